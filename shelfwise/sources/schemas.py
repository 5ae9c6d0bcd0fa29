"""Declared schemas and declared limits of the library's tables.

Every reader goes through these schemas so that a file whose columns drift from
the declaration fails loudly instead of flowing wrong types into the reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(6, 2)
# Computed fines are widened so that a few thousand days late cannot overflow.
WIDE_MONEY = T.DecimalType(12, 2)

BOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("publication_year", T.DateType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_copies", T.IntegerType()),
    T.StructField("available_copies", T.IntegerType()),
    T.StructField("price", MONEY),
])

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("membership_date", T.DateType()),
    T.StructField("membership_type", T.StringType()),
])

LOANS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("return_date", T.DateType()),
    T.StructField("fine_amount", MONEY),
    T.StructField("status", T.StringType()),
])

MEMBER_APPLICATIONS = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("membership_type", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

ISSUE_REQUESTS = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

LOAN_STATUS_UPDATES = T.StructType([
    T.StructField("update_seq", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

STOCK_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "books": BOOKS,
    "members": MEMBERS,
    "loans": LOANS,
    "loan_archive": LOANS,
    "member_applications": MEMBER_APPLICATIONS,
    "issue_requests": ISSUE_REQUESTS,
    "loan_status_updates": LOAN_STATUS_UPDATES,
    "stock_events": STOCK_EVENTS,
}

PRIMARY_KEYS = {"books": "book_id", "members": "member_id", "loans": "transaction_id"}

# Declared maximum text lengths, in characters, per table and column.
TEXT_LIMITS = {
    "books": {"title": 25, "author": 25, "publisher": 25, "isbn": 25, "category": 25},
    "members": {"first_name": 25, "last_name": 25, "email": 25, "phone": 25,
                "address": 50, "membership_type": 10},
    "loans": {"status": 10},
}

# Declared NOT NULL columns besides the primary key.
NOT_NULL = {"books": ["title", "publication_year"], "members": [], "loans": []}
