"""A partially or fully trained boosted classifier for one cross-validation fold."""

from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

from labtrail.models.settings import Booster
from labtrail.models.trees import BoostedTrees, Tree, as_records, from_records
from labtrail.storage.files import read_json, write_json


@dataclass(frozen=True)
class FoldModel:
    """A classifier fitted on all folds except the held-out `fold`."""

    booster: Booster
    fold: int
    # All trees fitted so far, including those after the best iteration.
    grown: BoostedTrees
    # Held-out ROC-AUC after 1, 2, 3... trees. Entries are None if the fold is missing a class.
    curve: tuple[float | None, ...] = ()

    @cached_property
    def best(self) -> int:
        """The smallest tree count with the highest ROC-AUC, or 0 before the first evaluation."""
        aucs = [-1 if auc is None else auc for auc in self.curve]
        return aucs.index(max(aucs)) + 1 if aucs else 0

    @property
    def trees(self) -> BoostedTrees:
        """The trees used for scoring, truncated at the best iteration if early stopping is on."""
        return self.grown.first(self.best) if self.booster.patience else self.grown

    @property
    def is_judged(self) -> bool:
        """Whether the validation curve includes the latest tree."""
        return len(self.curve) == len(self.grown)

    @property
    def may_grow(self) -> bool:
        """Whether to fit another tree, even if no unevaluated tree improves the best ROC-AUC."""
        patience = self.booster.patience
        within_patience = patience is None or len(self.grown) - self.best < patience
        return within_patience and len(self.grown) < self.booster.trees

    @property
    def is_finished(self) -> bool:
        """Whether all trees are evaluated and the tree budget or early stopping ended training."""
        return self.is_judged and not self.may_grow

    def with_tree(self, tree: Tree) -> Self:
        """Return a copy with `tree` appended but not yet evaluated."""
        return replace(self, grown=self.grown.extended([tree]))

    def with_area(self, auc: float | None) -> Self:
        """Return a copy with `auc` appended to the validation curve."""
        return replace(self, curve=(*self.curve, auc))

    def with_budget(self, trees: int) -> Self:
        """Return a copy with a new tree budget, truncating the fitted trees and curve to match."""
        booster = replace(self.booster, trees=trees)
        return type(self)(
            booster, self.fold, self.grown.first(trees), self.curve[:trees]
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the classifier and the state needed to resume training to a new directory."""
        scoring_trees = self.trees
        model = {
            "booster": asdict(self.booster),
            "fold": self.fold,
            "base_value": scoring_trees.base_value,
        }
        write_json(
            spark,
            f"{model_dir}/model.json",
            {**model, "trees": as_records(scoring_trees)},
        )
        resume_state = {
            "curve": self.curve,
            "later_trees": as_records(self.grown.trees[len(scoring_trees) :]),
        }
        write_json(spark, f"{model_dir}/search.json", resume_state)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by `save`."""
        model, resume_state = (
            read_json(spark, f"{model_dir}/{name}.json") for name in ("model", "search")
        )
        trees = from_records(model["trees"] + resume_state["later_trees"])
        boosted_trees = BoostedTrees(model["base_value"], trees)
        return cls(
            Booster(**model["booster"]),
            model["fold"],
            boosted_trees,
            tuple(resume_state["curve"]),
        )
