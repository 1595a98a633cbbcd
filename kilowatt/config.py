"""Business constants of the pricing model, in one frozen, overridable object."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Settings:
    # Flat tariff per kWh that every dynamic tariff is compared with.
    base_tariff: float = 15.0
    # Energy assumed for an idle hour: 9.0 kWh spread over 5.92 hours.
    idle_kwh: float = 9.0
    idle_hours: float = 5.92
    # Power of one charger in kW, used to turn telemetry hours into kWh.
    charger_kw: float = 7.0
    # Tariff arms the policy chooses from, per kWh, ascending.
    tariffs: tuple[int, ...] = (8, 10, 12, 15, 18, 21, 24)
    # Utilisation above which a district is congested, below which it is under-used.
    surge_threshold: float = 0.80
    discount_threshold: float = 0.30
    # Revenue of one session at the flat tariff, and energy per session.
    baseline_revenue: float = 134.14
    energy_per_session: float = 9.0
    # Bandit exploration rate and learning rate.
    epsilon: float = 0.15
    alpha: float = 0.1
    # Price elasticity of utilisation, and minutes of waiting per queue unit.
    elasticity: float = -0.3
    minutes_per_queue_unit: float = 5.0
    # Number of pricing episodes a run is cut into.
    episodes: int = 15
    # Trailing rows of the rolling volume feature (3 hours of 5-minute ticks).
    rolling_rows: int = 36
    # Trailing rows of the stand-in demand predictor (1 hour of 5-minute ticks).
    standin_rows: int = 12
    # Peak hours of sessions (13-17 GMT) and of district telemetry (18-21).
    session_peak_hours: tuple[int, ...] = (13, 14, 15, 16, 17)
    panel_peak_hours: tuple[int, ...] = (18, 19, 20, 21)
    # Cleaning limits for sessions.
    max_session_hours: float = 24.0
    max_kwh: float = 100.0
    # Upper bound of the price-sensitivity score.
    max_sensitivity: float = 5.0
    seed: int = 42
    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()

# Prior Q-value of each tariff arm per utilisation bin, arms in the order of
# Settings.tariffs (8, 10, 12, 15, 18, 21, 24).
PRIOR_Q = {
    "very_low": (0.3, 0.4, 0.5, 0.3, 0.1, 0.0, 0.0),
    "low": (0.2, 0.3, 0.4, 0.4, 0.2, 0.1, 0.0),
    "medium": (0.0, 0.1, 0.2, 0.5, 0.2, 0.1, 0.0),
    "high": (0.0, 0.0, 0.1, 0.2, 0.5, 0.4, 0.3),
    "very_high": (0.0, 0.0, 0.0, 0.1, 0.3, 0.5, 0.6),
}

# Utilisation bins in ascending order with their exclusive upper bounds.
UTIL_BINS = (("very_low", 0.2), ("low", 0.4), ("medium", 0.6), ("high", 0.8), ("very_high", None))

# Tariff arms a bin may choose from.
ALLOWED_TARIFFS = {
    "very_low": (8, 10, 12, 15),
    "low": (8, 10, 12, 15),
    "medium": (8, 10, 12, 15, 18, 21, 24),
    "high": (15, 18, 21, 24),
    "very_high": (15, 18, 21, 24),
}

# Time-of-day buckets by hour, with their order through the day.
TIME_OF_DAY = (("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 16), ("evening", 17, 21), ("late_night", 22, 23))

# Day names, Monday first (day_of_week 0).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
DAY_ABBREVIATIONS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# English month abbreviations as they appear in the session export's time text.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
