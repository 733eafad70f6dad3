"""Genre label handling.

A catalogue row's ``genres`` value is a list of labels joined by ``|``.  Labels
are kept exactly as written: no trimming, case folding or deduplication, empty
labels stay (``'A||B'`` gives ``'A', '', 'B'``), the empty string is one empty
label and a NULL value has no labels.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = "|"


def split_labels(genres: Column | str, separator: str = LABEL_SEPARATOR) -> Column:
    """Split a delimited label string into an array, keeping empty labels."""
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.split(genres, re.escape(separator), -1)
