"""Fill-in-the-middle (FIM): move a span from inside each text to its end, so that a model learns to infill.

Spark derives the split points from each document's id. Each task then transforms a whole chunk of texts at once. All
bytes of a segment shift by the same offset, so the cumulative sum of a difference array with one entry per segment
gives every byte's output position. Scattering to these positions builds the outputs, and gathering from them restores
the original texts.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, least, lit, sha2, substring, when

from feedmend.llm.arrays import binary_array, lengths_to_offsets
from feedmend.llm.corpus import map_chunks, select_texts, non_null_text
from feedmend.llm.words import utf8_buffers

PLAIN, PSM, SPM = "plain", "psm", "spm"

_FIM_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede each segment. They must not overlap, or segment boundaries would be ambiguous."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        sentinels = astuple(self)
        has_nesting = any(inner in outer for inner, outer in permutations(sentinels, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(sentinels, sentinels)
            for i in range(1, len(a))
        )
        if has_nesting or has_overlap:
            raise ValueError("No mark may hold another, or end as one begins.")

    def encoded(self) -> list[np.ndarray]:
        return [
            np.frombuffer(sentinel.encode(), np.uint8) for sentinel in astuple(self)
        ]


def apply_fim(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    marks: Sentinels = Sentinels(),
) -> DataFrame:
    """Split ``percent`` of the texts at two random code points, add sentinels and reorder the segments.

    Returns ``doc_id``, ``n`` (input length in code points), ``form``, ``prefix_chars``, ``middle_chars`` and the new
    ``text`` for each row. The form is ``spm`` (suffix, prefix, middle) for ``spm_percent`` of the transformed texts,
    and ``psm`` for the rest. Any segment may be empty. Texts left ``plain`` have null segment lengths.

    Null and empty texts, texts that contain a sentinel, and rows with a null id always stay plain. Sampling depends
    only on ``seed`` and the id, so reruns are deterministic and duplicate rows produce identical output.
    """
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]
    splits = [draw % (col("n") + 1) for draw in draws[:2]]
    is_fim = (col("n") > 0) & (draws[2] % 100 < percent)
    for sentinel in astuple(marks):
        is_fim &= ~col("text").contains(sentinel)
    form = when(
        is_fim, when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    ).otherwise(PLAIN)
    lengths = {
        "prefix_chars": least(*splits),
        "middle_chars": F.abs(splits[0] - splits[1]),
    }
    splits_df = (
        select_texts(documents)
        .withColumn("n", F.length("text").cast("long"))
        .withColumn("form", form)
        .withColumns(
            {
                name: when(col("form") != PLAIN, length)
                for name, length in lengths.items()
            }
        )
    )
    return map_chunks(
        splits_df,
        lambda chunk: _replace_texts(chunk, _scatter(chunk, marks)),
        _FIM_SCHEMA,
    )


def invert_fim(fim_df: DataFrame, marks: Sentinels = Sentinels()) -> DataFrame:
    """Restore each original text using only ``text`` and ``form``. All other columns pass through unchanged.

    A text is left unchanged if its form is plain, null or unknown, or if its sentinel positions do not match its form.
    """
    df = fim_df.withColumn("text", non_null_text())
    return map_chunks(
        df,
        lambda chunk: _replace_texts(chunk, _gather(chunk, marks)),
        df.schema.toNullable().toDDL(),
    )


def _scatter(chunk: pa.RecordBatch, marks: Sentinels) -> pa.BinaryArray:
    data, offsets = utf8_buffers(chunk["text"])
    char_starts = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    middle_starts = (
        np.searchsorted(char_starts, offsets[:-1])
        + chunk["prefix_chars"].fill_null(0).to_numpy()
    )
    suffix_starts = middle_starts + chunk["middle_chars"].fill_null(0).to_numpy()
    sizes = np.diff(
        [
            offsets[:-1],
            char_starts[middle_starts],
            char_starts[suffix_starts],
            offsets[1:],
        ],
        axis=0,
    )

    is_spm = _has_form(chunk, SPM)
    is_fim = is_spm | _has_form(chunk, PSM)
    sentinel_sizes = np.outer(list(map(len, marks.encoded())), is_fim)
    prefix, middle, suffix = sizes + sentinel_sizes
    new_offsets = lengths_to_offsets(prefix + middle + suffix)
    sentinel_starts = new_offsets[:-1] + np.array(
        [suffix * is_spm, prefix + suffix, prefix * ~is_spm]
    )

    output = np.empty(new_offsets[-1], np.uint8)
    output[_byte_positions(sizes, sentinel_starts + sentinel_sizes)] = data
    for starts, sentinel in zip(sentinel_starts, marks.encoded(), strict=True):
        output[starts[is_fim, None] + np.arange(len(sentinel))] = sentinel
    return binary_array(new_offsets, output)


def _gather(chunk: pa.RecordBatch, marks: Sentinels) -> pa.BinaryArray:
    data, offsets = utf8_buffers(chunk["text"])
    positions = np.array(
        [
            pc.find_substring(chunk["text"], token).to_numpy()
            for token in astuple(marks)
        ],
        np.int64,
    )
    prefix, middle, suffix = positions
    is_psm = _has_form(chunk, PSM) & (prefix == 0) & (suffix > 0) & (middle > suffix)
    is_spm = _has_form(chunk, SPM) & (suffix == 0) & (prefix > 0) & (middle > prefix)
    is_fim = is_psm | is_spm

    # Treat an unchanged text as a single middle segment with no sentinel.
    starts = (positions + [[len(sentinel)] for sentinel in marks.encoded()]) * is_fim
    ends = np.array(
        [
            suffix * is_psm + middle * is_spm,
            np.diff(offsets),
            middle * is_psm + prefix * is_spm,
        ]
    )
    sizes = ends - starts
    return binary_array(
        lengths_to_offsets(sizes.sum(axis=0)),
        data[_byte_positions(sizes, offsets[:-1] + starts)],
    )


def _byte_positions(sizes: np.ndarray, new_starts: np.ndarray) -> np.ndarray:
    """Map each byte of the original texts to its index in the FIM-transformed buffer.

    Both arguments have one column per text, and rows for prefix, middle and suffix.
    """
    old_starts = lengths_to_offsets(sizes.T.ravel())
    shifts = new_starts.T.ravel() - old_starts[:-1]
    differences = np.zeros(old_starts[-1] + 1, np.int64)
    np.add.at(differences, old_starts[:-1], np.diff(shifts, prepend=0))
    # A byte's new position is its shift plus its original index, which increases by one per byte.
    differences[1:] += 1
    return np.cumsum(differences, out=differences)[:-1]


def _has_form(chunk: pa.RecordBatch, form: str) -> np.ndarray:
    return pc.equal(chunk["form"], form).fill_null(False).to_numpy(zero_copy_only=False)


def _replace_texts(chunk: pa.RecordBatch, texts: pa.BinaryArray) -> dict:
    return dict(zip(chunk.column_names, chunk.columns, strict=True)) | {
        "text": texts.view(pa.string())
    }
