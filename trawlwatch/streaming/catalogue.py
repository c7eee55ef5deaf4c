"""Registry mapping each streaming job name to its builder and input tables, in argument order."""

from trawlwatch.streaming import alerts, landing, profiles, reputation, sessions

STREAM_JOBS = {
    "log_ingest": (landing.log_ingest_job, ["access_log"]),
    "request_dedup": (landing.request_dedup_job, ["request_events"]),
    "sessions": (sessions.sessions_job, ["request_events"]),
    "session_verdicts": (sessions.session_verdicts_job, ["request_events"]),
    "rate_alerts": (alerts.rate_alerts_job, ["request_events"]),
    "alert_cooldown": (alerts.alert_cooldown_job, ["request_events"]),
    "ip_profiles": (profiles.ip_profiles_job, ["request_events"]),
    "reputation_alerts": (
        reputation.reputation_alerts_job,
        ["request_events", "ip_reputation"],
    ),
}

# The arrival timestamp column of each input table.
ARRIVAL_COLUMNS = {
    "access_log": "received_at",
    "request_events": "ingested_at",
    "ip_reputation": "listed_at",
}
