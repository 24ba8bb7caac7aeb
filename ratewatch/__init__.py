"""ratewatch: find IP addresses that behave like bots in request traffic.

Events arrive as keyed JSON records in an event log. They are decoded, counted
per IP in sliding event-time windows, and an IP with more than a threshold of
requests in a window is flagged. Flagged IPs are kept in an active-bot lookup
that releases each one after a quiet period, and every flag is recorded in a
bot history. The same DataFrame operators serve batch jobs and Structured
Streaming; everything runs on Spark's built-in functions.
"""

from ratewatch.model import CONFIG, DEPLOYED, PROFILES, SPARSE, SPEC, Rule

__all__ = ["CONFIG", "DEPLOYED", "PROFILES", "SPARSE", "SPEC", "Rule"]
