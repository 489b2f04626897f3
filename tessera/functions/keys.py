"""Business-key normalisation and SHA-1 hash keys for the Data Vault.

The vault formula is ``sha1(concat(upper(trim(a)), upper(trim(b)), ...))``:
numbers are hashed as their decimal text, a NULL input makes the hash NULL,
and parts are joined with no separator unless ``sep`` is given.  Without a
separator distinct key tuples can collide ("11415"+"1863" equals
"114151"+"863"), so de-duplication should use a separated form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c) -> Column:
    """Upper-cased, space-trimmed text of a value; numbers become decimal text."""
    return F.upper(F.trim(_col(c).cast("string")))


def hash_key(*cols, sep: str = "", suffix: str | None = None,
             null_token: str | None = None) -> Column:
    """SHA-1 (40 lower-case hex digits) of normalised key parts.

    ``suffix`` appends a fixed text, giving a stable per-source key.
    ``null_token`` replaces NULL parts so the hash stays defined.
    """
    parts = [normalize(c) for c in cols]
    if null_token is not None:
        parts = [F.coalesce(p, F.lit(null_token)) for p in parts]
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            pieces.append(F.lit(sep))
        pieces.append(p)
    if suffix is not None:
        pieces.append(F.lit(suffix))
    return F.sha1(F.concat(*pieces))


def hash_diff(*cols, sep: str = "", null_token: str | None = None) -> Column:
    """Fingerprint of descriptive attributes; same formula as :func:`hash_key`."""
    return hash_key(*cols, sep=sep, null_token=null_token)
