"""Column roles used to clean and model a raw table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

INDEX_SUFFIX = "_index"
Z_SCORE_SUFFIX = "_z"


@dataclass(frozen=True)
class TableSpec:
    """Column specification for a raw table. Cleaning drops any columns not listed here.

    Attributes:
        key: The entity identifier column. Values may be duplicated or null.
        flags: Maps each binary column to the raw value that is encoded as 1.
        measures: The columns that are cast to integers.
        outcomes: The flags and measures that models predict. They are never used as features.
    """

    key: str
    flags: Mapping[str, str] = field(default_factory=dict)
    measures: tuple[str, ...] = ()
    outcomes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The flag columns followed by the measure columns."""
        return (*self.flags, *self.measures)

    @property
    def predictors(self) -> tuple[str, ...]:
        """The flags and measures that can be used as model features."""
        return tuple(name for name in self.columns if name not in self.outcomes)

    def only(self, *columns: str) -> "TableSpec":
        """Return a spec limited to the given flags and measures, so jobs can prune the rest."""
        unknown = [name for name in columns if name not in self.columns]
        if unknown:
            raise ValueError(f"Neither a flag nor a measure: {', '.join(unknown)}")
        return replace(
            self,
            flags={
                name: value for name, value in self.flags.items() if name in columns
            },
            measures=tuple(name for name in self.measures if name in columns),
        )

    def check_features(self, features: Iterable[str]) -> None:
        """Raise ValueError if a feature is the key, an outcome or an encoding of either."""
        forbidden = {
            f"{name}{suffix}".lower()
            for name in (self.key, *self.outcomes)
            for suffix in ("", INDEX_SUFFIX, Z_SCORE_SUFFIX)
        }
        leaks = [name for name in features if name.lower() in forbidden]
        if leaks:
            raise ValueError(
                f"The key, label and targets cannot be features: {', '.join(leaks)}"
            )
