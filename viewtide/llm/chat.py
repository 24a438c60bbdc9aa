"""Chat template formatting for training data, with role order validated by a state machine."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    first,
    flatten,
    floor,
    lag,
    lit,
    max_by,
    pmod,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm.tables import coalesce_to_empty
from viewtide.session import ship_library

ROLE, TEXT = "{role}", "{text}"
# The state is the previous turn's role; START is the initial state.
START = None
TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}

PART_TURNS = 1_024
_ENTITY_PATTERN = re.compile(r"&#([0-9]+);")
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_misplaced long, complete boolean"
)


@dataclass(frozen=True)
class Segment:
    """A turn template segment: ``ROLE``, ``TEXT`` or a literal. Included in the loss for the roles in ``loss_for``."""

    content: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    """A chat template defining the turn format and allowed role transitions. Defaults to ChatML.

    When a text or role contains one of ``controls``, that string's first character is escaped as a numeric entity such
    as ``&#60;``. The ampersand in ``&#`` is also escaped, which makes escaping reversible. Other text is unchanged.
    """

    segments: tuple[Segment, ...] = (
        Segment("<|im_start|>"),
        Segment(ROLE),
        Segment("\n"),
        Segment(TEXT, loss_for=("assistant",)),
        Segment("<|im_end|>"),
        Segment("\n"),
    )
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=TRANSITIONS.copy
    )
    final_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        contents = [segment.content for segment in self.segments]
        if contents.count(ROLE) != 1 or contents.count(TEXT) != 1:
            raise ValueError("a turn needs its role and its text once each")
        if not self._after(TEXT).startswith(self.controls) or not self._after(
            ROLE
        ).startswith(("\n", *self.controls)):
            raise ValueError(
                "a control string must follow the text, and one or a line feed the role"
            )
        if {control[0] for control in self.controls} & set("&#;0123456789").union(
            *(token[1:] for token in self.controls)
        ):
            raise ValueError(
                "the first character of a control string must not recur in one, nor in an entity"
            )

    def turn_pattern(self) -> re.Pattern:
        """Build a regex matching one formatted turn. The ``role`` and ``text`` groups capture escaped values."""
        groups = {ROLE: r"(?P<role>[^\n]*?)", TEXT: r"(?P<text>.*?)"}
        return re.compile(
            "".join(
                groups.get(segment.content, re.escape(segment.content))
                for segment in self.segments
            ),
            re.DOTALL,
        )

    def _after(self, placeholder: str) -> str:
        return "".join(segment.content for segment in self.segments).partition(
            placeholder
        )[2]


def format_conversations(
    turns_df: DataFrame, template: Template = Template(), part_turns: int = PART_TURNS
) -> DataFrame:
    """One row per conversation in ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    ``segments`` (``text, loss``) is the formatted text in order, ``misplaced`` lists the places of the turns that
    the machine does not allow, and ``complete`` says whether the last role may end a conversation. After a
    misplaced turn the machine goes on from its role, and no turn is dropped.

    A conversation whose turns are not all numbered within one range of ``part_turns``, or that has more turns, is
    ``split`` over tasks and rows, which ``first_turn`` orders. So no conversation is too long.

    A null text or role is empty, and null ids form one conversation. Turns go by ``turn``, nulls last, and ties
    by role and text. Repeated rows are repeated turns. No text is cut, and an empty table gives no rows.
    """
    previous_role = col("previous")
    role = col("role")
    is_allowed = lit(False)
    for state, next_roles in template.transitions.items():
        is_allowed |= previous_role.eqNullSafe(state) & role.isin(*next_roles)

    fields = {
        ROLE: _escape(role, (*template.controls, "\n")),
        TEXT: _escape(col("text"), template.controls),
    }
    segments = [
        struct(
            fields.get(segment.content, lit(segment.content)).alias("text"),
            role.isin(*segment.loss_for).alias("loss"),
        )
        for segment in template.segments
    ]
    return (
        _in_order(turns_df, part_turns)
        .groupBy("conv_id", "block", floor(col("place") / part_turns))
        .agg(
            F.min("place").alias("first_turn"),
            (count("*") < F.max("n_turns")).alias("split"),
            sort_array(collect_list(struct("place", array(*segments).alias("own"))))[
                "own"
            ].alias("turns"),
            sort_array(collect_list(when(~is_allowed, col("place")))).alias(
                "misplaced"
            ),
            max_by(role.isin(*template.final_roles), "place").alias("complete"),
        )
        .select(
            "conv_id",
            "first_turn",
            "split",
            flatten("turns").alias("segments"),
            "misplaced",
            "complete",
        )
    )


def summarize_formatted(
    formatted_df: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return one row of counts and digests per conversation.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped segments included in the loss. Only split conversations are shuffled again,
    and their parts are hashed incrementally.
    """
    ship_library(formatted_df.sparkSession)
    pattern = template.turn_pattern()
    schema = to_arrow_schema(StructType.fromDDL(_SUMMARY_SCHEMA))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        summaries = (
            _summarize_conversation(conv_id, conv_parts, pattern)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while summary_batch := list(islice(summaries, 10_000)):
            yield pa.RecordBatch.from_pylist(summary_batch, schema)

    split_df = (
        formatted_df.where("split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        formatted_df.where("NOT split")
        .mapInArrow(summarize, _SUMMARY_SCHEMA)
        .union(split_df.mapInArrow(summarize, _SUMMARY_SCHEMA))
    )


def unescape(text: str) -> str:
    """Decode numeric entities to restore the original text or role."""
    return _ENTITY_PATTERN.sub(lambda entity: chr(int(entity[1])), text)


def _escape(text: Column, controls: tuple[str, ...]) -> Column:
    for control in ("&#", *controls):
        text = replace(text, lit(control), lit(f"&#{ord(control[0])};{control[1:]}"))
    return text


def _in_order(turns_df: DataFrame, block_size: int) -> DataFrame:
    """Add each turn's position (``place``), the ``previous`` role and its conversation's ``n_turns``.

    Each block of turn numbers is sorted separately. A sentinel row at the start of each block carries the turn count
    and last role of the preceding blocks.
    """
    df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        coalesce_to_empty("role"),
        coalesce_to_empty("text"),
    )
    df = df.withColumn("block", col("turn") - pmod("turn", block_size))
    blocks_df = df.groupBy("conv_id", "block").agg(
        count("*").alias("n"), F.max(struct("turn", "role")).alias("end")
    )
    conv_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("block"))
    sentinels_df = blocks_df.select(
        "conv_id",
        "block",
        lag("end.role").over(conv_window).alias("role"),
        (F.sum("n").over(conv_window) - col("n")).alias("n_before"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        asc_nulls_last("n_before"), "turn", "role", "text"
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    window_cols = {
        "place": first("n_before").over(running_window)
        + row_number().over(block_window)
        - 2,
        "previous": lag("role").over(block_window),
        "n_turns": first("n_turns").over(running_window),
    }
    return (
        df.unionByName(sentinels_df, allowMissingColumns=True)
        .withColumns(window_cols)
        .where("n_before IS NULL")
    )


def _summarize_conversation(
    conv_id: int | None, parts: Iterator[dict], pattern: re.Pattern
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_misplaced"), 0
    )
    for part in parts:
        text = "".join(segment["text"] for segment in part["segments"])
        for turn in pattern.finditer(text):
            turns_hash.update(
                f"{unescape(turn['role'])}\n{unescape(turn['text'])}\n".encode()
            )
            counts["n_turns"] += 1
        loss_text = "".join(
            unescape(segment["text"]) for segment in part["segments"] if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
        counts["n_misplaced"] += len(part["misplaced"])
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests, "complete": part["complete"]}
