"""User-facing output tables that batch and streaming jobs write to a store."""

from barloom.jobs import portal, reports, validation
from barloom.streaming import monitors, upserts

OUTPUT_TABLES = (
    portal.COMPANY_PROFILES,
    reports.REPORT,
    reports.SCREENS,
    validation.FEED_ACCEPTED,
    validation.FEED_REJECTS,
    validation.BAR_FILE_REJECTS,
    validation.CONVERTED_BARS,
    upserts.BUY_POWER_ALERTS,
    monitors.ARRIVALS,
    monitors.LATE_BARS,
    monitors.FEED_HEALTH,
)
