"""Dataset profiles: the declared columns and bounds of each labelled source."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Profile:
    """Declared schema and checks of one labelled table.

    features: feature columns in canonical order, all double.
    scaled: features that the robust scaler centres and divides.
    non_negative: features that must not be below 0.
    label: the 0/1 target column.
    key: the row id column, never checked and never a feature.
    time: the column that orders rows in time, if there is one.
    """

    name: str
    features: tuple[str, ...]
    scaled: tuple[str, ...]
    non_negative: tuple[str, ...] = ()
    label: str = "Class"
    key: str = "txn_id"
    time: str | None = None
    min_rows: int = 0
    rate_bounds: tuple[float, float] = (0.0, 1.0)
    min_recall: float = 0.85
    staging_f1: float = 0.74
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.features + (self.label,)


CARD_FEATURES = ("Time", "Amount") + tuple(f"V{i}" for i in range(1, 29))
CREDIT_FEATURES = tuple(f"x{i}" for i in range(1, 24))
CHAIN_FEATURES = tuple(f"f{i}" for i in range(1, 166))

CARD = Profile(
    name="card",
    features=CARD_FEATURES,
    scaled=("Time", "Amount"),
    non_negative=("Time", "Amount"),
    key="txn_id",
    time="Time",
    min_rows=200_000,
    rate_bounds=(0.0005, 0.05),
)

CREDIT = Profile(
    name="credit",
    features=CREDIT_FEATURES,
    scaled=CREDIT_FEATURES,
    key="account_id",
    min_rows=25_000,
    rate_bounds=(0.05, 0.5),
    min_recall=0.65,
    staging_f1=0.45,
)

CHAIN = Profile(
    name="chain",
    features=CHAIN_FEATURES,
    scaled=CHAIN_FEATURES,
    key="txId",
    min_rows=40_000,
    rate_bounds=(0.05, 0.20),
    min_recall=0.65,
)

PROFILES = {p.name: p for p in (CARD, CREDIT, CHAIN)}
