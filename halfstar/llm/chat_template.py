"""Render canonical turns as training text with a loss mask, and parse it back, in native Spark.

Control strings in the text are escaped to prevent turn injection: a backslash is inserted after
the control string's first character, even if backslashes are already there. Removing one restores
the text exactly. All other backslashes, such as those in source code, are left unchanged.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.chat_layouts import LAYOUTS, Layout, add_canonical_turns
from halfstar.llm.columns import once, with_struct_fields_once


def _prefix_sums(sizes: Column) -> Column:
    """Compute inclusive prefix sums. The stride doubles each pass, so long chats stay cheap."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.array_size(sizes) + 1)))
    return F.aggregate(exponents, sizes.cast("array<bigint>"), scan_step)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, role, ``separator``, text and ``end``.

    The control strings are these markers plus the ``reserved`` special tokens. The loss mask covers
    the text of the ``learned`` roles and, if ``learn_ends`` is set, their end markers.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: Sequence[str] = ("assistant",)
    learn_ends: bool = False

    def __post_init__(self) -> None:
        forbidden_chars = {"\\", *(control[:1] for control in self.controls)}
        if (
            len({self.start, self.separator, self.end}) < 3
            or any(
                len(control) < 2
                or forbidden_chars & set(control[1:])
                or "\\" in control
                for control in self.controls
            )
            or any(
                control.startswith(other)
                for control, other in permutations(self.controls, 2)
            )
        ):
            raise ValueError(
                "control strings must differ, never overlap and hold no backslash"
            )

    @property
    def controls(self) -> list[str]:
        return sorted({self.start, self.separator, self.end, *self.reserved})

    def _gaps(self, infix: str) -> str:
        """Build a regex that matches a control string's first character followed by ``infix``.

        Any number of backslashes may precede the rest of the control string.
        """
        tails_by_head: dict[str, list[str]] = {}
        for control in self.controls:
            tails_by_head.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        patterns = (
            rf"{head}(?={infix}\\*+(?:{'|'.join(tails)}))"
            for head, tails in tails_by_head.items()
        )
        return f"({'|'.join(patterns)}){infix}"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._gaps(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._gaps(r"\\"), "$1")

    def _pieces(self, turn: Column) -> Column:
        role, text = (
            self.escape(F.coalesce(turn[name], F.lit(""))) for name in ("role", "text")
        )
        text_suffix, footer = (self.end, "") if self.learn_ends else ("", self.end)
        header = F.concat(F.lit(self.start), role, F.lit(self.separator))
        return F.array(header, F.concat(text, F.lit(text_suffix)), F.lit(footer))

    def render(self, turns: Column) -> Column:
        """Return a struct of the ``formatted`` text and its ``loss_spans``."""

        def build_spans(offsets: Column) -> Column:
            def build_span(turn: Column, index: Column) -> Column:
                fields = []
                for prefix, end_offsets in (("", offsets[0]), ("byte_", offsets[1])):
                    start = end_offsets[3 * index]
                    end = end_offsets[3 * index + 1]
                    fields += start.alias(f"{prefix}start"), (end - start).alias(
                        f"{prefix}length"
                    )
                return F.when(turn["role"].isin(*self.learned), F.struct(*fields))

            return F.array_compact(F.transform(turns, build_span))

        def render_segments(segments: Column) -> Column:
            offsets = (
                _prefix_sums(F.transform(segments, length_fn))
                for length_fn in (F.length, F.octet_length)
            )
            formatted = F.array_join(segments, "").alias("formatted")
            return F.struct(
                formatted, once(F.array(*offsets), build_spans).alias("loss_spans")
            )

        return once(F.flatten(F.transform(turns, self._pieces)), render_segments)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into turns."""

        def parse_turn(raw_turn: Column) -> Column:
            header, text = (
                F.substring_index(raw_turn, self.separator, side) for side in (1, -1)
            )
            role = F.substring_index(header, self.start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def texts_under(self, spans: Column, formatted: Column) -> Column:
        """Extract the unescaped text covered by each span."""

        def extract_span(data: Column, span: Column) -> Column:
            start, length = (
                span[name].cast("int") for name in ("byte_start", "byte_length")
            )
            return self.unescape(F.substring(data, start + 1, length).cast("string"))

        encoded = formatted.cast("binary")
        return once(
            encoded,
            lambda data: F.transform(spans, lambda span: extract_span(data, span)),
        )


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one ``conv_id, turns`` row per conversation.

    Null roles and texts become empty strings. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows produce duplicate turns. Other columns are ignored. Each
    conversation becomes a single row, so like a document it must fit in one task.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = F.struct(
        F.isnull("turn"), "turn", F.struct(role, text).alias("said")
    )
    turns = F.sort_array(F.collect_list(sortable_turn))["said"]
    # Repartition first, since map-side partial aggregation would not reduce the shuffle size.
    return turns_df.repartition("conv_id").groupBy("conv_id").agg(turns.alias("turns"))


def format_turns(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``formatted`` text and ``loss_spans`` for each row's ``turns``.

    Each span has a zero-based ``start`` and a ``length``, in both code points and UTF-8 bytes. Null
    ``turns`` yield nulls, and an empty array yields an empty string. A null role or text is treated
    as empty, and empty text in a learned role yields an empty span. Each chat is formatted whole
    and independently, so duplicate rows are preserved. Existing columns with the output names are
    overwritten.
    """
    return with_struct_fields_once(chats_df, once(F.col("turns"), template.render))


def format_records(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Apply ``add_canonical_turns`` and then ``format_turns`` to each row's JSON ``record``."""
    return format_turns(add_canonical_turns(records_df, layouts), template)
