"""Generic DataFrame operators that are independent of any particular feed.

They all handle skew the same way: partial aggregation reduces rows to one per day, or one per timestamp, before any
window function or list aggregation. The data a single task holds for one user is therefore bounded by the time
range, regardless of how many raw rows that user has.
"""

USER_KEYS = ("user_id",)
USER_DATE_KEYS = ("user_id", "date")
