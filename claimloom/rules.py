"""Business rules for feature computation: code lists, time windows and thresholds."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Self

DEFAULT_AS_OF = date(2026, 6, 9)


@dataclass(frozen=True)
class Rules:
    """Settings configurable per health plan. String matching is exact and case-sensitive."""

    # ICD-10 families of type 2 diabetes, hypertension, ischaemic heart disease, heart failure,
    # asthma and migraine.
    chronic_prefixes: tuple[str, ...] = ("E11", "I10", "I25", "I50", "J45", "G43")
    # Provider specialties whose claims count as specialist care.
    specialist_specialties: tuple[str, ...] = (
        "Cardiology",
        "Endocrinology",
        "Neurology",
        "Orthopedics",
        "Radiology",
    )
    emergency_place: str = "ER"
    # Service code prefixes and their categories. The first match wins.
    category_prefixes: tuple[tuple[str, str], ...] = (
        ("99", "evaluation_management"),
        ("8", "laboratory"),
        ("7", "radiology"),
        ("9", "therapy"),
        ("J", "pharmacy"),
    )
    other_category: str = "procedure"
    # Length of each of the two periods that the cost trend compares.
    trend_months: int = 6
    # Days' supply of medication that counts as full adherence.
    adherence_days: int = 365
    # Minimum number of distinct referrers for a provider's referrals to count as diverse.
    diverse_referrers: int = 2
    # Cost quantiles: upper bounds of the low and medium member tiers, and service outlier cutoff.
    low_tier_quantile: float = 0.33
    medium_tier_quantile: float = 0.66
    outlier_quantile: float = 0.90

    @classmethod
    def from_json_file(cls, path: str | Path) -> Self:
        """Load overrides from a local JSON file and apply them to the default rules."""
        return cls.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, object]) -> Self:
        """Apply overrides from a parsed JSON object to the default rules."""
        return cls(**{name: _freeze(value) for name, value in overrides.items()})


def _freeze(value: object) -> object:
    return tuple(map(_freeze, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
