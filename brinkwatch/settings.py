"""Configurable run settings and their defaults."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Settings for a single run.

    Attributes:
        tickers: Issuers to process; ``None`` selects all configured issuers.
        start_date: First trading day to include.
        default_country: Country whose macro indicators apply when an issuer or watchlist does not specify one.
        news_lang: Default feed language for watchlists.
        news_region: Default feed region for watchlists.
        lookback_days: Maximum age of a feed entry, relative to its pull date.
        feed_limit: Maximum number of entries to read from each feed response.
        use_archives: Build features from the bulk macro release and the headline archive
            instead of the ingested responses.
        macro_lag_months: Months after 1 January at which a year's macro indicators take effect.
        macro_carry_years: Number of years to forward-fill a country's latest macro indicators.
        horizon: Forward return horizon, in trading rows.
        threshold: Forward return at or below which a row is labelled as distress.
        train_share: Fraction of complete rows used for training, in chronological order.
        cutoff: Score at or above which an issuer is flagged.
        model_name: Model from the landing model table that reports use for scoring.
    """

    tickers: tuple[str, ...] | None = None
    start_date: date = date(2018, 1, 1)
    default_country: str = "IN"
    news_lang: str = "en"
    news_region: str = "IN"
    lookback_days: int = 90
    feed_limit: int = 200
    use_archives: bool = False
    macro_lag_months: int = 0
    macro_carry_years: int = 0
    horizon: int = 30
    threshold: float = -0.10
    train_share: float = 0.8
    cutoff: float = 0.5
    model_name: str = "current"

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.feed_limit < 1:
            raise ValueError("horizon and feed_limit must be at least 1")
        if min(self.lookback_days, self.macro_lag_months, self.macro_carry_years) < 0:
            raise ValueError(
                "lookback_days, macro_lag_months and macro_carry_years must not be negative"
            )
        if not 0 < self.train_share < 1:
            raise ValueError("train_share must lie strictly between 0 and 1")


DEFAULTS = Settings()
