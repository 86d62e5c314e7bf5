"""Declared schemas, keys and column limits of the warehouse and landing tables.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


REPOSITORIES = _schema(
    ("id", LONG, False),
    ("name", STR, False),
    ("full_name", STR, False),
    ("description", STR, True),
    ("url", STR, True),
    ("stars", INT, True),
    ("forks", INT, True),
    ("open_issues", INT, True),
    ("default_branch", STR, True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
    ("last_synced_at", TS, True),
)

CONTRIBUTORS = _schema(
    ("id", LONG, False),
    ("login", STR, False),
    ("avatar_url", STR, True),
    ("profile_url", STR, True),
    ("type", STR, True),
)

COMMITS = _schema(
    ("sha", STR, False),
    ("repo_id", LONG, False),
    ("contributor_id", LONG, True),
    ("author_name", STR, True),
    ("author_email", STR, True),
    ("message", STR, True),
    ("committed_at", TS, True),
    ("inserted_at", TS, True),
)

LANGUAGES = _schema(
    ("id", LONG, False),
    ("repo_id", LONG, False),
    ("language", STR, False),
    ("bytes", LONG, True),
)

SYNC_LOG = _schema(
    ("id", LONG, False),
    ("repo_id", LONG, False),
    ("synced_at", TS, True),
    ("commits_fetched", INT, True),
    ("contributors_fetched", INT, True),
)

CONTRIBUTOR_SUMMARY = _schema(
    ("contributor_id", LONG, False),
    ("login", STR, True),
    ("total_commits", INT, True),
)

COMMITTER_DATES = _schema(
    ("sha", STR, False),
    ("committer_date", TS, True),
)

API_RESPONSES = _schema(
    ("run_id", LONG, False),
    ("repo_id", LONG, False),
    ("endpoint", STR, False),
    ("page", INT, False),
    ("status", INT, False),
    ("fetched_at", TS, False),
    ("body", STR, False),
)

#: The six warehouse tables, in load order.
WAREHOUSE = {
    "repositories": REPOSITORIES,
    "contributors": CONTRIBUTORS,
    "commits": COMMITS,
    "languages": LANGUAGES,
    "sync_log": SYNC_LOG,
    "contributor_summary": CONTRIBUTOR_SUMMARY,
}

ALL_TABLES = {**WAREHOUSE, "committer_dates": COMMITTER_DATES, "api_responses": API_RESPONSES}

#: Primary key of each warehouse table.
PRIMARY_KEYS = {
    "repositories": ("id",),
    "contributors": ("id",),
    "commits": ("sha",),
    "languages": ("id",),
    "sync_log": ("id",),
    "contributor_summary": ("contributor_id",),
}

#: Every declared unique key, primary keys first.
UNIQUE_KEYS = {
    "repositories": [("id",), ("full_name",)],
    "contributors": [("id",), ("login",)],
    "commits": [("sha",)],
    "languages": [("id",), ("repo_id", "language")],
    "sync_log": [("id",)],
    "contributor_summary": [("contributor_id",)],
}

#: Columns that must hold a value.
REQUIRED = {
    "repositories": ["id", "name", "full_name"],
    "contributors": ["id", "login"],
    "commits": ["sha", "repo_id"],
    "languages": ["id", "repo_id", "language"],
    "sync_log": ["id", "repo_id"],
    "contributor_summary": ["contributor_id"],
}

#: Maximum length in characters of bounded string columns.
MAX_LENGTH = {
    "sha": 40,
    "type": 50,
    "default_branch": 100,
    "language": 100,
    "name": 255,
    "full_name": 255,
    "login": 255,
    "author_name": 255,
    "author_email": 255,
    "url": 500,
    "avatar_url": 500,
    "profile_url": 500,
}

#: Foreign keys as (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("commits", "repo_id", "repositories", "id"),
    ("commits", "contributor_id", "contributors", "id"),
    ("languages", "repo_id", "repositories", "id"),
    ("sync_log", "repo_id", "repositories", "id"),
    ("contributor_summary", "contributor_id", "contributors", "id"),
]

#: Landing endpoints and the page size the API uses for listings.
ENDPOINTS = ("repository", "contributors", "commits", "languages")
LISTING_ENDPOINTS = ("contributors", "commits")
PAGE_SIZE = 100

#: Fields a repository object must carry to be loadable.
REPOSITORY_FIELDS = (
    "id",
    "name",
    "full_name",
    "html_url",
    "stargazers_count",
    "forks_count",
    "open_issues_count",
    "default_branch",
    "created_at",
    "updated_at",
)

#: Values given to columns a writer omits (an explicit NULL stays NULL).
#: "now" stands for the load's run timestamp.
DEFAULTS = {
    "repositories": {"stars": 0, "forks": 0, "open_issues": 0, "created_at": "now", "updated_at": "now",
                     "last_synced_at": "now"},
    "contributors": {"type": "User"},
    "commits": {"inserted_at": "now"},
    "languages": {"bytes": 0},
    "sync_log": {"synced_at": "now", "commits_fetched": 0, "contributors_fetched": 0},
    "contributor_summary": {"total_commits": 0},
}
