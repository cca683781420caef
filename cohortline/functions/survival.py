"""SQL expressions for probabilities and for converting hazards to survival curves."""


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability. The result stays within [0, 1] even for extreme inputs."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def is_probability(value: str) -> str:
    """Check whether the value is in [0, 1]. False for NaN."""
    return f"({value} >= 0 AND {value} <= 1)"


def cumulative_survival(hazards: str) -> str:
    """Return the cumulative product of 1 - hazard over an array. Entries are null from the first null hazard on."""
    prev_survival = "IF(size(_alive) = 0, 1D, element_at(_alive, -1))"
    # An empty slice gives the accumulator the same type as the hazards array, including nullable elements.
    return (
        f"aggregate({hazards}, slice({hazards}, 1, 0), "
        f"(_alive, _hazard) -> concat(_alive, array({prev_survival} * (1D - _hazard))))"
    )


def complements(probabilities: str) -> str:
    """Return 1 - p for each element of an array."""
    return f"transform({probabilities}, _probability -> 1D - _probability)"
