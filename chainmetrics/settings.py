"""Run settings for the option-chain jobs.

Every value enters Spark plans as a literal, so Catalyst can fold it.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ChainSettings:
    """Tunable constants of the enrichment and the quality checks."""

    # Flat continuously compounded risk-free rate used by Black-Scholes.
    risk_free_rate: float = 0.053
    # Calendar days per year when turning days to expiration into years.
    days_per_year: float = 365.0
    # Implied volatilities above this cap are treated as unsolvable.
    iv_cap: float = 5.0
    # Largest tolerated share of rows without an implied volatility.
    iv_null_tolerance: float = 0.20
    # A row is a volume outlier when volume exceeds this multiple of open interest.
    volume_oi_multiple: float = 10.0
    # Flagged rows kept per check as diagnostic samples.
    sample_size: int = 3


DEFAULT_SETTINGS = ChainSettings()
