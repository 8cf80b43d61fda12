"""Schemas of the five forum tables.

``STORED`` describes the full tables as the export delivers them; every column is
nullable.  ``LOADED`` lists the typed columns that the CSV loaders bind by header name:
the columns the five headline analyses read.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

FORUM_TABLES = ("posts", "users", "comments", "badges", "votes")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


L, I, S, T, B = LongType(), IntegerType(), StringType(), TimestampNTZType(), BooleanType()

STORED = {
    "posts": _schema(
        ("Id", L), ("PostTypeId", I), ("AcceptedAnswerId", L), ("ParentId", L),
        ("CreationDate", T), ("Score", I), ("ViewCount", L), ("Body", S), ("OwnerUserId", L),
        ("OwnerDisplayName", S), ("LastEditorUserId", L), ("LastEditDate", T),
        ("LastActivityDate", T), ("Title", S), ("Tags", S), ("AnswerCount", I),
        ("CommentCount", I), ("FavoriteCount", I), ("ClosedDate", T), ("ContentLicense", S)),
    "users": _schema(
        ("Id", L), ("Reputation", L), ("CreationDate", T), ("DisplayName", S),
        ("LastAccessDate", T), ("WebsiteUrl", S), ("Location", S), ("AboutMe", S),
        ("Views", L), ("UpVotes", L), ("DownVotes", L), ("AccountId", L)),
    "comments": _schema(
        ("Id", L), ("PostId", L), ("Score", L), ("Text", S), ("CreationDate", T),
        ("UserDisplayName", S), ("UserId", L), ("ContentLicense", S)),
    "badges": _schema(
        ("Id", L), ("UserId", L), ("Name", S), ("Date", T), ("Class", I), ("TagBased", B)),
    "votes": _schema(
        ("Id", L), ("PostId", L), ("VoteTypeId", I), ("UserId", L), ("BountyAmount", I),
        ("CreationDate", T)),
}

LOADED = {
    "posts": _schema(("Id", L), ("PostTypeId", I), ("CreationDate", T), ("OwnerUserId", L),
                     ("ViewCount", L), ("Title", S), ("CommentCount", L)),
    "users": _schema(("Id", L), ("DisplayName", S), ("Reputation", L), ("Location", S)),
    "comments": _schema(("PostId", L), ("Score", L)),
    "badges": _schema(("Name", S), ("Date", T)),
    "votes": _schema(("PostId", L), ("VoteTypeId", I), ("CreationDate", T)),
}
