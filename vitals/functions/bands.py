"""Classify values against thresholds. A null value always gets a null label."""

from dataclasses import dataclass

from vitals.functions.sql import case_when, literal

RED, YELLOW, GREEN = "red", "yellow", "green"

# Alternating labels and boundaries in ascending order: label, boundary, label, ..., label.
type Bands = tuple[str | float, ...]


def classify_value(value: str, conditions: dict[str, str], otherwise: str) -> str:
    """Return the label of the first condition, such as `"> 66"`, that the value satisfies."""
    branches = [
        (f"{value} {condition}", literal(label))
        for condition, label in conditions.items()
    ]
    return case_when([*branches, (f"{value} IS NOT NULL", literal(otherwise))])


def status_band(value: str, bands: Bands) -> str:
    """Return the label of the band containing the value. Lower bounds are inclusive, upper bounds exclusive."""
    conditions = {
        f"< {literal(boundary)}": label
        for label, boundary in zip(bands[:-1:2], bands[1::2], strict=True)
    }
    return classify_value(value, conditions, otherwise=bands[-1])


@dataclass(frozen=True)
class Target:
    """Inclusive thresholds for `success` and `warning`; anything worse is `danger`."""

    success: float
    warning: float

    @property
    def lower_is_better(self) -> bool:
        return self.success < self.warning

    def status(self, value: str) -> str:
        operator = "<=" if self.lower_is_better else ">="
        return classify_value(
            value,
            {
                f"{operator} {self.success}": "success",
                f"{operator} {self.warning}": "warning",
            },
            "danger",
        )
