"""Identity keys: composite keys of insured person and coverage, used to match policies with no known number yet."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

KEY_FIELDS = ("surname", "birth", "place", "carrier", "effective", "coverage")


def build_key(first_col: Column | str, *other_cols: Column | str) -> Column:
    """Concatenate the columns with underscores. Any null input makes the key null, so a partial key never matches."""
    separator = lit("_")
    return concat(first_col, *(part for col in other_cols for part in (separator, col)))


def normalize_zip(zip_code: Column | str) -> Column:
    """Normalise a zip code for identity keys: strip leading zeros and the ``.0`` suffix that spreadsheets append."""
    return regexp_replace(zip_code, r"\A0+|\.0\z", "")


@dataclass(frozen=True)
class KeyFormat:
    """A CRM identity key format and the policy column that stores it."""

    column: str
    date_pieces: int
    optional_coverage: bool = False

    def is_readable(self, key: Column | str) -> Column:
        """Return whether the key has the expected number of underscore-separated parts for this format."""
        max_parts = sum(self._widths)
        return size(split(key, "_")).between(
            max_parts - 1 if self.optional_coverage else max_parts, max_parts
        )

    def fields(self, key: Column | str) -> Column:
        """Parse the key into a string array of its ``KEY_FIELDS``, or null if it has the wrong number of parts."""
        parts = split(key, "_")
        starts = accumulate(self._widths, initial=1)
        fields = [
            array_join(F.slice(parts, next(starts), width), "_")
            for width in self._widths
        ]
        return when(self.is_readable(key), array(*fields))

    @property
    def _widths(self) -> list[int]:
        return [
            self.date_pieces if field in ("birth", "effective") else 1
            for field in KEY_FIELDS
        ]


# Sample_1950_3_7_1234_Alder_2021_2_1_DVH
ZIP_KEY = KeyFormat("identity_key", date_pieces=3)
# Sample_1950-3-7_QA_Moorland_2021-2-1_Medicare Supplement
STATE_KEY = KeyFormat("identity_key_alt", date_pieces=1, optional_coverage=True)
