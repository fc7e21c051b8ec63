"""Compute Newton leaf values with L1 and L2 regularisation, and prune low-gain splits.

To second order, adding v to the log-odds of a node's students changes their regularised log loss by
G v + (H + l2) v^2 / 2 + l1 |v|, where G and H are the node's gradient and Hessian sums. If T is G
soft-thresholded by l1, the optimal v is -T / (H + l2), which reduces the loss by half of
T^2 / (H + l2).
"""

import math

from labtrail.models.settings import Booster
from labtrail.models.trees import ROOT, Node, Tree, children


def regularise_tree(tree: Tree, booster: Booster, node_id: int = ROOT) -> Tree:
    """Compute node values and gains for the subtree at `node_id`, and prune its splits top-down.

    A split that fails the gain or child Hessian threshold becomes a leaf regardless of its
    descendants, so every remaining split meets all thresholds.
    """
    node = tree[node_id]
    leaf = Node(*node[:3], value=booster.rate * _newton_step(node, booster))
    if not node.is_split:
        return {node_id: leaf}
    child_nodes = [tree[child_id] for child_id in children(node_id)]
    gain = sum(
        _loss_reduction(child, booster) for child in child_nodes
    ) - _loss_reduction(node, booster)
    min_hessian_sum = min(child.hessian_sum for child in child_nodes)
    if (
        gain <= 0
        or gain < booster.min_split_gain
        or min_hessian_sum < booster.min_child_hessian
    ):
        return {node_id: leaf}
    left, right = (
        regularise_tree(tree, booster, child_id) for child_id in children(node_id)
    )
    return {node_id: node._replace(value=leaf.value, gain=gain)} | left | right


def _newton_step(node: Node, booster: Booster) -> float:
    thresholded_gradient = math.copysign(
        max(abs(node.gradient_sum) - booster.l1, 0), node.gradient_sum
    )
    return (
        -thresholded_gradient / (node.hessian_sum + booster.l2)
        if thresholded_gradient
        else 0.0
    )


def _loss_reduction(node: Node, booster: Booster) -> float:
    return _newton_step(node, booster) ** 2 * (node.hessian_sum + booster.l2)
