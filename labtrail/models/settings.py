"""Hyperparameters for the three boosted-tree classifiers and their ensemble."""

from dataclasses import dataclass, replace
from typing import Self


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for one gradient-boosted tree classifier."""

    name: str
    trees: int
    rate: float
    blend_weight: float
    depth: int = 4
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    # Leaf regularization: `l1` shrinks the gradient sum, and `l2` is added to the Hessian sum.
    l1: float = 0.0
    l2: float = 0.0
    # Minimum gain required to split. Gain is twice the expected reduction in regularized log loss.
    min_split_gain: float = 0.0
    # Minimum Hessian sum in each child of a split. A student of weight 1 adds at most 0.25.
    min_child_hessian: float = 0.0
    # Row weights are Exp(1) samples raised to this power, so 0 gives uniform weights.
    weight_temperature: float = 0.0
    # Number of consecutive trees that share the same sampled rows and weights.
    redraw_every: int = 1
    # Stop early after this many trees without a better validation ROC-AUC. None keeps all trees.
    patience: int | None = None

    def __post_init__(self) -> None:
        counts = (
            self.trees,
            self.redraw_every,
            1 if self.patience is None else self.patience,
        )
        if min(counts) < 1:
            raise ValueError(
                "The tree budget, the redraw interval and the patience start at 1."
            )
        if min(self.l1, self.l2, self.min_split_gain, self.min_child_hessian) < 0:
            raise ValueError("Leaf penalties and split limits can't be negative.")

    @property
    def column(self) -> str:
        """The name of this model's probability column in score tables."""
        return f"p_{self.name}"


# The three classifiers, with their full tree budgets and blend weights.
LARGE_LEAVES = Booster(
    "large_leaves",
    trees=4000,
    rate=0.015,
    blend_weight=0.35,
    row_share=0.75,
    feature_share=0.75,
    min_leaf_rows=40,
    l1=1.0,
    l2=1.0,
    min_split_gain=0.01,
    redraw_every=5,
    patience=150,
)
SUBSAMPLED = Booster(
    "subsampled",
    trees=3500,
    rate=0.015,
    blend_weight=0.35,
    row_share=0.7,
    feature_share=0.6,
    min_leaf_rows=12,
    l1=1.0,
    l2=1.0,
    min_split_gain=1.5,
    min_child_hessian=3.0,
)
REWEIGHTED = Booster(
    "reweighted",
    trees=3000,
    rate=0.02,
    blend_weight=0.30,
    l2=3.0,
    weight_temperature=0.5,
    patience=250,
)


@dataclass(frozen=True)
class Settings:
    """Training configuration for the ensemble."""

    boosters: tuple[Booster, ...] = (LARGE_LEAVES, SUBSAMPLED, REWEIGHTED)
    # Whether to include the 16 interaction and power features.
    extras: bool = False
    folds: int = 7
    # Seed for fold assignment. Each fold's models are seeded with this plus the fold index.
    seed: int = 42
    # Inverse L2 strength: the stacker minimizes this * summed log loss + 0.5 * ||weights||^2.
    stack_loss_weight: float = 0.1
    # Weight of the stacker in the final probability. The weighted blend gets the remainder.
    stack_share: float = 0.5

    @property
    def blend_weights(self) -> dict[str, float]:
        """The blend weights, keyed by probability column name."""
        return {booster.column: booster.blend_weight for booster in self.boosters}

    def with_budget(self, trees: int, rate: float) -> Self:
        """Return a copy with the given tree budget and learning rate for all boosters."""
        return self.for_all(trees=trees, rate=rate)

    def for_all(self, **overrides) -> Self:
        """Return a copy with the given field overrides applied to every `Booster`."""
        return replace(
            self, boosters=tuple(replace(b, **overrides) for b in self.boosters)
        )

    def with_patience(self, patience: int) -> Self:
        """Return a copy with the given patience for the boosters that use early stopping."""
        boosters = (
            replace(b, patience=patience) if b.patience else b for b in self.boosters
        )
        return replace(self, boosters=tuple(boosters))

    def only(self, *names: str) -> Self:
        """Return a copy with only the named boosters."""
        return replace(
            self, boosters=tuple(b for b in self.boosters if b.name in names)
        )


# Every tree level takes a distributed pass, so training time scales with the number of trees.
FULL = Settings()
# On a log of 15,000 students, validation ROC-AUC peaks at 5 to 16 trees at this rate, then falls.
STANDARD = FULL.with_budget(trees=16, rate=0.2)
# Enough trees to locate the ROC-AUC peak on a different log.
EXPLORATORY = FULL.with_budget(trees=40, rate=0.2)
QUICK = FULL.with_budget(trees=8, rate=0.2)
# Stops after three trees without improvement, which is rarely premature at this learning rate.
LOW_PATIENCE = STANDARD.with_patience(3)
