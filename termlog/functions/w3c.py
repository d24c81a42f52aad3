"""Column expressions for web-server access-log lines in the W3C extended format.

A request line has 15 fields separated by spaces or tabs: date, time, site,
server ip, method, url path, query, port, user name, client ip, user agent
(spaces written as '+'), status, substatus, win32 status and time taken in ms.
Lines whose first non-blank character is '#' are directives (headers).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from termlog.functions.text import strict_int

# Names of the 15 fields of a request line, in order.
REQUEST_FIELDS = (
    "date", "time", "site", "server_ip", "method", "url", "query", "port", "username",
    "client_ip", "user_agent", "status", "substatus", "win32_status", "time_taken_ms",
)

# Typed numeric fields and their column types.
NUMERIC_FIELDS = {"port": "int", "status": "int", "substatus": "int",
                  "win32_status": "bigint", "time_taken_ms": "bigint"}

BLANK_PATTERN = "^[ \\t\\n\\r\\x0B\\f]*\\z"
HEADER_PATTERN = "^[ \\t\\n\\r\\x0B\\f]*#"


def is_blank_line(line: Column) -> Column:
    return line.rlike(BLANK_PATTERN)


def is_header_line(line: Column) -> Column:
    return line.rlike(HEADER_PATTERN)


def request_fields(line: Column) -> Column:
    """Fields after trimming spaces and tabs at both ends and splitting on their runs.

    These are exactly the maximal runs of characters other than space and tab.
    """
    return F.regexp_extract_all(line, F.lit("[^ \\t]+"), 0)


def utc_event_time(date: Column, time: Column) -> Column:
    """``yyyy-MM-dd`` and ``HH:mm:ss`` read as UTC; null unless both are valid.

    The explicit offset keeps the result independent of the session time zone.
    """
    shaped = date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z") & time.rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    parsed = F.try_to_timestamp(F.concat(date, F.lit(" "), time, F.lit(" +00:00")),
                                F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.when(shaped, parsed)


def unsigned(text: Column, type_name: str) -> Column:
    return strict_int(text, type_name, signed=False)


def dash_to_null(text: Column) -> Column:
    return F.when(text != "-", text)
