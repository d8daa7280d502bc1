"""Team name normalization for matching spelling variants."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII replacements for Latin letters that have no Unicode decomposition.
_TRANSLITERATIONS = {
    "æ": "ae",
    "ð": "d",
    "đ": "d",
    "ı": "i",
    "ł": "l",
    "ø": "o",
    "œ": "oe",
    "þ": "th",
}
_COMBINING_MARKS = range(0x0300, 0x0370)


def normalize_name(column: str) -> Column:
    """Normalize case and character width, and strip accents, spaces, punctuation and symbols.

    Spark has no built-in Unicode normalization, so this runs as a pandas UDF on Arrow batches.
    """
    translation_table = {
        **str.maketrans(_TRANSLITERATIONS),
        **dict.fromkeys(_COMBINING_MARKS),
    }

    def normalize(name: str) -> str:
        chars = (
            unicodedata.normalize("NFKD", name).casefold().translate(translation_table)
        )
        return "".join(char for char in chars if unicodedata.category(char)[0] in "LMN")

    def normalize_batch(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return F.pandas_udf(normalize_batch, "string")(column)
