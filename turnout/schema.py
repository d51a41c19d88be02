"""Declared schemas of the feed records, the archive and the message logs.

Declaring the schema skips the inference pass over the whole archive and
keeps column pruning and nested-field pruning effective at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


IDENTIFIER = _s(("identifier", StringType()))
OTHER_SERVICES = _s(("facebook", IDENTIFIER), ("flickr", IDENTIFIER), ("linkedin", IDENTIFIER),
                    ("tumblr", IDENTIFIER), ("twitter", IDENTIFIER))
EVENT = _s(("event_id", StringType()), ("event_name", StringType()),
           ("event_url", StringType()), ("time", LongType()))
TOPIC = _s(("topic_name", StringType()), ("urlkey", StringType()))
VENUE = _s(("venue_id", LongType()), ("venue_name", StringType()),
           ("lat", DoubleType()), ("lon", DoubleType()))

# The RSVP feed record (member without the photo feed's ``name``).
RSVP_MEMBER = _s(("member_id", LongType()), ("member_name", StringType()),
                 ("photo", StringType()), ("other_services", OTHER_SERVICES))
RSVP_GROUP = _s(("group_id", LongType()), ("group_name", StringType()),
                ("group_urlname", StringType()), ("group_city", StringType()),
                ("group_state", StringType()), ("group_country", StringType()),
                ("group_lat", DoubleType()), ("group_lon", DoubleType()),
                ("group_topics", ArrayType(TOPIC)))
RSVP = _s(("rsvp_id", LongType()), ("mtime", LongType()), ("guests", LongType()),
          ("response", StringType()), ("visibility", StringType()),
          ("event", EVENT), ("member", RSVP_MEMBER), ("venue", VENUE), ("group", RSVP_GROUP))

# The archive holds the union of the rsvps, comments and photos feeds.
ARCHIVE_MEMBER = _s(("member_id", LongType()), ("member_name", StringType()),
                    ("name", StringType()), ("photo", StringType()),
                    ("other_services", OTHER_SERVICES))
ARCHIVE_GROUP = _s(*[(f.name, f.dataType) for f in RSVP_GROUP.fields],
                   ("id", LongType()), ("name", StringType()), ("urlname", StringType()),
                   ("city", StringType()), ("state", StringType()), ("country", StringType()),
                   ("join_mode", StringType()))
PHOTO_ALBUM = _s(("photo_album_id", LongType()),
                 ("event", _s(("id", LongType()), ("name", StringType()))),
                 ("group", _s(("id", LongType()), ("name", StringType()), ("urlname", StringType()),
                              ("group_lat", DoubleType()), ("group_lon", DoubleType()))))
ARCHIVE = _s(("rsvp_id", LongType()), ("mtime", LongType()), ("guests", LongType()),
             ("response", StringType()), ("visibility", StringType()),
             ("event", EVENT), ("member", ARCHIVE_MEMBER), ("venue", VENUE), ("group", ARCHIVE_GROUP),
             ("comment", StringType()), ("id", LongType()), ("in_reply_to", LongType()),
             ("status", StringType()), ("table_name", StringType()),
             ("photo_id", LongType()), ("caption", StringType()), ("ctime", LongType()),
             ("photo_link", StringType()), ("highres_link", StringType()),
             ("photo_album", PHOTO_ALBUM))

# Landed announcements of open events.
OPEN_EVENTS = _s(("record_id", LongType()), ("mtime", LongType()), ("status", StringType()), ("description", StringType()),
                 ("event", _s(("event_id", StringType()), ("event_name", StringType()), ("time", LongType()))),
                 ("group", _s(("group_id", LongType()), ("group_name", StringType()), ("group_city", StringType()),
                              ("group_country", StringType()), ("group_topics", ArrayType(TOPIC)))))

# One message of the message bus (feed topics and metric topics alike).
MESSAGE = _s(("topic", StringType()), ("kafka_partition", IntegerType()),
             ("kafka_offset", LongType()), ("arrival", TimestampType()), ("value", StringType()))
