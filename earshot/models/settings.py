"""Hyperparameters for the factor models."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True, order=True)
class AlsConfig:
    """Hyperparameters for an implicit ALS model."""

    n_factors: int = 5
    reg: float = 0.001
    alpha: float = 1.0

    def __post_init__(self) -> None:
        if self.n_factors < 1 or self.reg <= 0 or self.alpha < 0:
            raise ValueError(
                f"n_factors and reg must be positive and alpha not negative, got {self}"
            )

    def columns(self) -> list[Column]:
        """Return one literal column per hyperparameter, aliased to its name."""
        values = {
            "n_factors": self.n_factors,
            "reg": float(self.reg),
            "alpha": float(self.alpha),
        }
        return [lit(value).alias(name) for name, value in values.items()]

    def matches(self) -> Column:
        """Return a predicate that matches rows with these hyperparameters."""
        return (
            (col("n_factors") == self.n_factors)
            & (col("reg") == self.reg)
            & (col("alpha") == self.alpha)
        )


@dataclass(frozen=True)
class WarpConfig:
    """Model and training hyperparameters for WARP."""

    n_factors: int = 10
    learning_rate: float = 0.12
    max_draws: int = 10
    steps_per_epoch: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.n_factors, self.learning_rate, self.max_draws, self.steps_per_epoch
            )
            <= 0
        ):
            raise ValueError(
                f"all parameters but the seed must be positive, got {self}"
            )
