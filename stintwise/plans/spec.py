"""Configuration and constraints for race plan generation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from stintwise import rules
from stintwise.functions.numbers import Range

# Stint length range, in laps, for each tyre compound.
STINT_LAPS = {"Soft": Range(10, 14), "Medium": Range(18, 24), "Hard": Range(28, 34)}


@dataclass(frozen=True)
class Car:
    """Strategy settings for one of the team's two cars.

    ``offset`` delays the first stop so that the cars do not queue in the pit lane. One-stop plans are
    excluded when the car starts at grid position ``two_stops_from`` or further back.
    """

    offset: int = 0
    two_stops_from: int | None = None


@dataclass(frozen=True)
class PlanSpec:
    """Plan generation settings: race length, tyre compounds, the two cars and the shortlist size per car."""

    race_laps: int = 60
    stint_laps: Mapping[str, Range] = field(default_factory=STINT_LAPS.copy)
    one_stop_sequences: tuple[tuple[str, str], ...] = (
        ("Medium", "Hard"),
        ("Hard", "Medium"),
    )
    car_a: Car = Car()
    car_b: Car = Car(offset=1, two_stops_from=6)
    shortlist_size: int = 20
    seed: int = rules.SEED

    def __post_init__(self):
        if len({compound[0] for compound in self.stint_laps}) < len(self.stint_laps):
            raise ValueError(
                "Plans are named by their compounds' initials, so these must differ"
            )

    @property
    def cars(self) -> dict[str, Car]:
        return {"A": self.car_a, "B": self.car_b}

    def first_pit_laps(self, sequence: Sequence[str], car: Car) -> range:
        """Return the valid first pit laps for a sequence and car. Two-stop plans need at least one lap per stint."""
        first_stint = self.stint_laps[sequence[0]]
        min_lap = max(first_stint.low + car.offset, 0)
        max_lap = max(first_stint.high + car.offset, 0)
        if len(sequence) == 3:
            min_middle_laps = max(self.stint_laps[sequence[1]].low, 1)
            min_lap = max(min_lap, 1)
            max_lap = min(max_lap, self.race_laps - min_middle_laps - 1)
        return range(min_lap, max_lap + 1)

    def sequences(self) -> list[tuple[str, ...]]:
        """Return the configured one-stop sequences and all two-stop sequences that change compound at each stop."""
        compounds = self.stint_laps.keys()
        two_stop_sequences = [
            (first, middle, last)
            for middle in compounds
            for first in compounds - {middle}
            for last in compounds - {middle}
        ]
        return [*self.one_stop_sequences, *sorted(two_stop_sequences)]
