"""Chat formatting: conversations become text segments with loss flags, by a declarative template."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.llm.expressions import nulls_last, to_valid_utf8

# A conversation is ordered in blocks of this many turn numbers, so that a long one spreads over many tasks.
BLOCK_TURNS = 256


@dataclass(frozen=True)
class Role:
    """A state of the machine: how its turn is marked, which roles may follow, and whether a chat may end on it."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    trained: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format and its finite-state machine, whose states are the start and the ``roles``.

    A turn of any other role is written as the first of ``other_markers``, the role, the second, the text and the
    third. Inside texts, ``escape`` is doubled and put after the first character of every marker, so that no text can
    pass for markup and every text can be restored.
    """

    begin: str
    roles: Mapping[str, Role]
    first_roles: tuple[str, ...]
    other_markers: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        named = {
            *self.first_roles,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        if unknown := named - set(self.roles):
            raise ValueError(f"Transitions lead to undeclared roles: {sorted(unknown)}")
        if len(self.escape) != 1 or any(
            len(marker) < 2 or self.escape in marker for marker in self.markers
        ):
            raise ValueError(
                "The escape must be one character, and each marker at least two others"
            )
        openings = [
            self.other_markers[0],
            *(role.opening for role in self.roles.values()),
        ]
        if any(
            sum(other.startswith(opening) for other in openings) > 1
            for opening in openings
        ):
            raise ValueError("No opening marker may begin with another")
        closings = [
            *self.other_markers[1:],
            *(role.closing for role in self.roles.values()),
        ]
        if any(
            closing.endswith(closing[:size])
            for closing in closings
            for size in range(1, len(closing))
        ):
            raise ValueError(
                "A closing marker that ends as it begins could start inside a text"
            )

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        of_roles = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return [*filter(None, [self.begin]), *of_roles, *self.other_markers]

    def escaped(self, text: Column) -> Column:
        """The text with no marker left in it."""
        doubled = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        marker_start = f"(?s)(?={'|'.join(map(re.escape, self.markers))})(.)"
        return F.regexp_replace(doubled, marker_start, f"$1\\{self.escape}")

    def unescape(self, text: str) -> str:
        """The inverse of :meth:`escaped`."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def parse(self, pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
        """The role and original text of each turn of a formatted conversation, which may be cut anywhere."""
        pending = ""
        for piece in pieces:
            pending, start = pending + piece, 0
            while found := self._next_turn(pending, start):
                role, text, start = found
                yield role, self.unescape(text)
            pending = pending[start:]
        if pending:
            raise ValueError(f"Not a whole turn: {pending[:80]!r}")

    def _next_turn(self, formatted: str, start: int) -> tuple[str, str, int] | None:
        for role, pattern in self._turn_patterns:
            if match := pattern.match(formatted, start):
                return (
                    self.unescape(match[1]) if role is None else role,
                    match[match.lastindex],
                    match.end(),
                )
        return None

    @cached_property
    def _turn_patterns(self) -> list[tuple[str | None, re.Pattern]]:
        markers = {
            name: (role.opening, role.closing) for name, role in self.roles.items()
        } | {None: self.other_markers}
        begin = f"(?s)(?:{re.escape(self.begin)})?"
        return [
            (name, re.compile(begin + "(.*?)".join(map(re.escape, own))))
            for name, own in markers.items()
        ]


INSTRUCT = ChatTemplate(
    begin="<s>",
    first_roles=("system", "user"),
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role(
            "[ANSWER]", "</s>", followed_by=("user",), trained=True, final=True
        ),
    },
)


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Turn rows of ``conv_id, turn, role, text`` into three segments each: opening, escaped text and closing.

    Returns ``conv_id``, the ``segment`` number from 0, ``role``, ``text``, ``loss`` and ``error``; a conversation's
    texts in segment order are its training text. ``error`` is set on the segments of a turn that the state machine
    rejects: ``unknown_role``, ``bad_start``, ``bad_transition`` or ``unfinished``. Such turns are formatted all the
    same; see :func:`well_formed`.

    The result is partitioned by a further column, ``block``, and ``n_blocks`` says how many of those a conversation
    takes. One that takes a single block can thus be put together without another shuffle.

    Turns are ordered by ``turn``, nulls last, then by role and text; a repeated row is another turn. A null role or
    text is empty, and rows without a ``conv_id`` form one conversation. Other columns are ignored. A very long text
    stays one segment, and an empty table gives none.
    """
    role = F.col("role")
    previous = F.col("previous")
    text = template.escaped(F.col("text"))
    roles = template.roles

    def of_role(attribute: str, which: Column = role) -> Column:
        entries = (
            F.lit(item)
            for name, state in roles.items()
            for item in (name, _plain(getattr(state, attribute)))
        )
        return F.try_element_at(F.create_map(*entries), which)

    error = (
        F.when(~role.isin(list(roles)), "unknown_role")
        .when(previous.isNull() & ~role.isin(list(template.first_roles)), "bad_start")
        .when(
            ~F.array_contains(of_role("followed_by", previous), role), "bad_transition"
        )
        .when(F.col("last") & ~of_role("final"), "unfinished")
    )
    before_role, after_role, other_closing = map(F.lit, template.other_markers)
    opening = F.coalesce(
        of_role("opening"), F.concat(before_role, template.escaped(role), after_role)
    )
    trained = F.coalesce(of_role("trained"), F.lit(False))
    parts = [
        (
            F.concat(F.when(previous.isNull(), template.begin).otherwise(""), opening),
            F.lit(False),
        ),
        (text, trained),
        (
            F.coalesce(of_role("closing"), other_closing),
            trained & F.lit(template.train_on_closing),
        ),
    ]
    first = F.col("position") * len(parts)
    segments = (
        F.struct(
            (first + offset).alias("segment"),
            role,
            part.alias("text"),
            loss.alias("loss"),
        )
        for offset, (part, loss) in enumerate(parts)
    )
    return _add_turn_positions(turns).select(
        "conv_id",
        F.inline(F.array(*segments)),
        error.alias("error"),
        "block",
        "n_blocks",
    )


def filter_valid_conversations(segments: DataFrame) -> DataFrame:
    """The segments of the conversations that the state machine accepts."""
    rejected = (
        segments.filter("error IS NOT NULL")
        .selectExpr("conv_id AS rejected_id")
        .distinct()
    )
    return segments.join(rejected, F.expr("conv_id <=> rejected_id"), "left_anti")


def _plain(value: object) -> object:
    return list(value) if isinstance(value, tuple) else value


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Each turn with its ``block``, its ``position`` from 0, the ``previous`` role and whether it is the ``last``."""
    block = F.struct(
        "conv_id",
        F.call_function("div", nulls_last("turn"), F.lit(BLOCK_TURNS)).alias("number"),
    )
    rows = turns.select(
        block.alias("block"),
        nulls_last("turn").alias("turn"),
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    chat = Window.partitionBy("block.conv_id")
    blocks = (
        rows.groupBy("block")
        .agg(
            F.count("*").alias("turns"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "block",
            (F.sum("turns").over(chat.orderBy("block.number")) - F.col("turns")).alias(
                "turns_before"
            ),
            F.lag("last_role").over(chat.orderBy("block.number")).alias("role_before"),
            F.sum("turns").over(chat).alias("all_turns"),
            F.count("*").over(chat).alias("n_blocks"),
        )
    )
    # As a key of the window, n_blocks lets a later filter on it reach the join.
    within = Window.partitionBy("block", "n_blocks").orderBy("turn", "role", "text")
    position = F.col("turns_before") + F.row_number().over(within) - 1
    placed = rows.repartition("block").join(blocks.hint("merge"), "block")
    return placed.select(
        "block.conv_id",
        "block",
        "n_blocks",
        "role",
        "text",
        position.alias("position"),
        F.coalesce(F.lag("role").over(within), "role_before").alias("previous"),
        (position + 1 == F.col("all_turns")).alias("last"),
    )
