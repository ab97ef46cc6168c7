"""Chat formatting with a state machine over roles and per-segment loss flags.

A template states, as data, how a turn opens and closes, which role may follow
which, and whose text is trained on. Formatting yields an array of segments
(text, loss); joined, they are the training text. Control strings inside a turn's
role or text are escaped, so that the training text can be read back exactly.

Defined cases: NULL texts and roles are empty. Turns are ordered by turn (NULL
first), then role, then text, so ties and repeated rows have a fixed order and
repeated rows are kept. A conversation whose roles break the turn order is formatted
all the same, and ``first_error`` is the place of its first wrong turn. Other
columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, the state machine over roles, and the trained roles.

    ``follows`` maps a role to the roles that may come next; the start is "".
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>\n"
    control: str = "<|"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHATML = ChatTemplate()


def escape(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Ampersands first, then the start of control strings, so that no marker is left in the text."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit(template.control),
                     F.lit("&lt;" + template.control[1:]))


def unescape(text: Column, template: ChatTemplate = CHATML) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;" + template.control[1:]), F.lit(template.control)),
                     F.lit("&amp;"), F.lit("&"))


def _escape_role(role: Column, template: ChatTemplate) -> Column:
    return F.replace(escape(role, template), F.lit("\n"), F.lit("&#10;"))


def _unescape_role(role: Column, template: ChatTemplate) -> Column:
    return unescape(F.replace(role, F.lit("&#10;"), F.lit("\n")), template)


def _first_error(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine: the state is the last role; the first turn that its state doesn't allow is an error."""
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, nexts in template.follows.items() for b in nexts])
    moves = F.zip_with(F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size(roles) - 1)), roles,
                       lambda state, role: F.concat(state, F.lit("\n"), role))
    wrong = F.transform(moves, lambda move: ~F.array_contains(allowed, move))
    return F.nullif(F.array_position(wrong, True), F.lit(0)).cast("int")


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (array of text, loss) and ``first_error``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.open), _escape_role(t["role"], template), F.lit(template.after_role))
        return F.array(part(head, F.lit(False)), part(escape(t["text"], template), t["role"].isin(*template.trained)),
                       part(F.lit(template.close), F.lit(False)))

    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    _first_error(F.transform("turns", lambda t: t["role"]), template).alias("first_error")))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")


def read_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(text, "\\Q" + template.close + "\\E")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, template.after_role, 1)
        body = F.substr(piece, F.length(role) + F.lit(len(template.after_role) + 1))
        return F.struct(_unescape_role(F.substr(role, F.lit(len(template.open) + 1)), template).alias("role"),
                        unescape(body, template).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format all conversations and read them back: sizes and digests of the turns and of the trained text."""
    formatted = format_chats(turns, template).select("conv_id", "segments", "first_error",
                                                     training_text(F.col("segments")).alias("formatted"))
    back = formatted.select("conv_id", "first_error", F.length("formatted").cast("long").alias("formatted_chars"),
                            read_turns(F.col("formatted"), template).alias("turns"),
                            trained_text(F.col("segments"), template).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       "formatted_chars", "first_error")
