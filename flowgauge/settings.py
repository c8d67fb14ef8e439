"""Default job settings and validation helpers."""

# Default filters for the address report and the tracker.
TRACKED_ADDRESS = "10.152.152.11"
TRAFFIC_TYPE = "P2P"
START_DATE = "23/02/2016"
END_DATE = "24/02/2016"

# Streaming interval, replay rate and global random seed.
INTERVAL_SECONDS = 2
MESSAGES_PER_SECOND = 100
SEED = 1337


class SettingsError(ValueError):
    """Raised when a job is started with missing or invalid settings."""


def require(**settings: object) -> None:
    """Fail fast with a ``SettingsError`` listing any settings that are ``None`` or empty."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")


def require_positive(**settings: float) -> None:
    """Raise ``SettingsError`` unless every setting is present and positive."""
    require(**settings)
    invalid = [name for name, value in settings.items() if value <= 0]
    if invalid:
        raise SettingsError(f"settings must be above zero: {', '.join(invalid)}")
