"""Local calendar dates of instants, independent of the session's time zone.

The session time zone belongs to whoever owns the ``SparkSession``; these helpers never
read it. Instants are turned into UTC wall-clock ``TIMESTAMP_NTZ`` values and then moved to
the target zone with ``convert_timezone``, which applies that zone's daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Santiago"
STAMP_FORMAT = "yyyyMMdd"

# A UTC instant written exactly as YYYY-MM-DDTHH:MM:SSZ.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_to_utc_wall(c: Column | str) -> Column:
    """A ``TIMESTAMP`` (an instant) as its UTC wall-clock time, typed ``TIMESTAMP_NTZ``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)


def local_date_stamp_of_utc_wall(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """``YYYYMMDD`` of a UTC wall-clock ``TIMESTAMP_NTZ`` seen in ``zone``; NULL stays NULL."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))
    return F.date_format(local, STAMP_FORMAT)


def local_date_stamp(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """``YYYYMMDD`` of a timestamp column in ``zone``.

    ``TIMESTAMP`` values are instants; ``TIMESTAMP_NTZ`` values are read as UTC wall-clock
    times. Use :func:`local_date_stamp_of_utc_wall` directly when the type is known to be
    ``TIMESTAMP_NTZ``.
    """
    return local_date_stamp_of_utc_wall(instant_to_utc_wall(c), zone)


def iso_utc_text_to_utc_wall(c: Column | str) -> Column:
    """Text of exactly the form ``YYYY-MM-DDTHH:MM:SSZ`` as a UTC wall-clock time.

    Any other form, an impossible date such as February 30 included, gives NULL.
    """
    c = _col(c)
    parts = [F.substring(c, start, length).cast("int") for start, length in
             ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(c.rlike(ISO_UTC_PATTERN), F.try_make_timestamp_ntz(*parts))


def today_stamp(zone: str = DEFAULT_ZONE) -> Column:
    """Today's date in ``zone`` as ``YYYYMMDD``, taken from the query's start time."""
    return local_date_stamp(F.current_timestamp(), zone)
