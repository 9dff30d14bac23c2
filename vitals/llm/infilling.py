"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a text's middle to the end, marked by sentinels."""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from vitals.llm.arrays import Ragged, text_slices
from vitals.llm.frames import SLICE_BYTES, temp_column_name, text_of
from vitals.llm.swar import UnitEnds, UnitRule, character_ends, token_ends

PLAIN = "plain"
# Segment order for each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_CUT_FIELDS = ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment.

    They must not contain or overlap each other, so that splitting a text cannot create a spurious sentinel.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        nested = any(a in b for a, b in permutations(astuple(self), 2))
        overlapping = any(
            b.startswith(a[i:])
            for a, b in product(astuple(self), repeat=2)
            for i in range(1, len(a))
        )
        if nested or overlapping:
            raise ValueError(
                f"Sentinels must neither contain nor overlap each other: {astuple(self)}"
            )


def _cut(texts: pa.Array, random_values: np.ndarray, unit: UnitRule) -> pa.Array:
    text_bytes = Ragged.from_binary(texts)
    units = UnitEnds(text_bytes, unit)
    characters = UnitEnds(text_bytes, character_ends)
    unit_offsets = units.units_within(text_bytes.offsets)
    unit_counts = np.diff(unit_offsets)
    boundaries = np.vstack(
        [
            text_bytes.offsets[:-1],
            units.bytes_of(
                unit_offsets[:-1] + np.sort(random_values % (unit_counts + 1), axis=0)
            ),
        ]
    )
    lengths = [
        *np.diff(boundaries, axis=0),
        *np.diff(characters.units_within(boundaries), axis=0),
    ]
    return pa.StructArray.from_arrays([unit_counts, *lengths], _CUT_FIELDS)


def _compute_split_points(
    text: Column, first_random: Column, second_random: Column, unit: UnitRule
) -> Column:
    """Compute the split points in a UDF that returns only lengths; the text is rearranged in the JVM by byte offset."""

    def process_batch(
        texts: pa.Array, first_values: pa.Array, second_values: pa.Array
    ) -> pa.Array:
        random_values = np.vstack([first_values.to_numpy(), second_values.to_numpy()])
        return pa.concat_arrays(
            [
                _cut(texts[rows], random_values[:, rows], unit)
                for rows in text_slices(texts, SLICE_BYTES)
            ]
        )

    return_type = f"struct<{', '.join(f'{name}: long' for name in _CUT_FIELDS)}>"
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        text, first_random, second_random
    )


def _hash_random_values(id_column: str, seed: int) -> list[Column]:
    """Derive four pseudorandom unsigned 32-bit integers from the first 16 bytes of the SHA-256 of `seed:id`."""
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col(id_column).cast("string"), lit(""))), 256
    )
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]


def _select_by_form(
    form: Column, plain_text: Column, rearrange: partial[Column]
) -> Column:
    return coalesce(
        *(when(form == name, rearrange(order)) for name, order in FORMS.items()),
        plain_text,
    )


def _build_fim_example(
    text: Column, cut: Column, sentinels: Sentinels, order: tuple[str, ...]
) -> Column:
    data = text.cast("binary")
    prefix_bytes = cut["prefix_bytes"].cast("int")
    middle_bytes = cut["middle_bytes"].cast("int")
    segments = {
        "prefix": substr(data, lit(1), prefix_bytes),
        "middle": substr(data, prefix_bytes + 1, middle_bytes),
        "suffix": substr(data, prefix_bytes + middle_bytes + 1),
    }
    parts = (
        part
        for name in order
        for part in (lit(getattr(sentinels, name)), segments[name].cast("string"))
    )
    return concat(*parts)


def fill_in_middle(
    docs: DataFrame,
    unit: UnitRule = token_ends,
    rate_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Convert `rate_percent` of the texts to FIM examples, with `spm_percent` of those in suffix-first (SPM) format.

    Both split points fall on boundaries defined by `unit`, a rule from `swar`, and any segment may be empty. Split
    points and format are derived from a hash of `seed` and the id, so reruns and duplicate rows give the same result;
    all null ids share the same random values. Empty texts and texts containing a sentinel stay `plain`, and null texts
    become empty strings.

    Adds the columns `n` (the unit count), `form`, `prefix_chars` and `middle_chars`. The last two are lengths in code
    points and are null for plain texts. No shuffle is required.
    """
    first_random, second_random, rate_random, form_random = _hash_random_values(
        id_column, seed
    )
    cut_column = temp_column_name()
    form_column = temp_column_name()
    text = col(text_column)
    cut = col(cut_column)
    form = col(form_column)
    is_ineligible = reduce(
        or_, (text.contains(sentinel) for sentinel in astuple(sentinels)), text == ""
    )
    form_expr = when(is_ineligible | (rate_random % 100 >= rate_percent), PLAIN).when(
        form_random % 100 < spm_percent, "spm"
    )
    with_splits = docs.withColumn(text_column, text_of(text_column)).withColumns(
        {
            cut_column: _compute_split_points(text, first_random, second_random, unit),
            form_column: form_expr.otherwise("psm"),
        }
    )
    lengths = {
        name: when(form != PLAIN, cut[name])
        for name in ("prefix_chars", "middle_chars")
    }
    output = _select_by_form(
        form, text, partial(_build_fim_example, text, cut, sentinels)
    )
    return with_splits.withColumns(
        {text_column: output, "n": cut["n"], "form": form, **lengths}
    ).drop(cut_column, form_column)


def _reassemble_text(
    example: Column, sentinels: Sentinels, order: tuple[str, ...]
) -> Column:
    markers = [getattr(sentinels, name) for name in order]
    tails = [substring_index(example, marker, -1) for marker in markers]
    leading_segments = [
        substring_index(tail, next_marker, 1)
        for tail, next_marker in zip(tails[:-1], markers[1:], strict=True)
    ]
    segments = dict(zip(order, [*leading_segments, tails[-1]], strict=True))
    return concat(segments["prefix"], segments["middle"], segments["suffix"])


def restore_original_text(
    text_column: str = "text",
    form_column: str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Invert `fill_in_middle`, reconstructing the original text from just the example and its format."""
    example = col(text_column)
    return _select_by_form(
        col(form_column), example, partial(_reassemble_text, example, sentinels)
    )
