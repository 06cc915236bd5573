"""Model presets for predicting clan type and member trophies."""

from collections.abc import Sequence
from dataclasses import replace

from clanlens.models.boosting import Boosting
from clanlens.models.forest import Forest
from clanlens.models.linear import Linear
from clanlens.models.logistic import Logistic
from clanlens.models.validation import Candidate
from clanlens.schema import CLAN_TYPE, MEMBER_TROPHIES

LOGISTIC = Logistic(max_iter=20)
LOGISTIC_L2 = Logistic(reg=0.1, max_iter=10)
FOREST = Forest(trees=100, depth=10)
FOREST_LARGE = replace(FOREST, trees=150)
LINEAR = Linear()
LINEAR_ELASTIC = Linear(reg=0.1, l1_ratio=0.2)
BOOSTING = Boosting()

HOLDOUT_CANDIDATES = (
    Candidate("logistic", LOGISTIC, CLAN_TYPE),
    Candidate("logistic_l2", LOGISTIC_L2, CLAN_TYPE),
    Candidate("forest", FOREST, CLAN_TYPE),
    Candidate("forest_large", FOREST_LARGE, CLAN_TYPE),
    Candidate("linear", LINEAR, MEMBER_TROPHIES),
    Candidate("linear_elastic", replace(LINEAR_ELASTIC, max_iter=10), MEMBER_TROPHIES),
)

CV_LOGISTIC = Candidate(
    "logistic", Logistic(reg=0.01, l1_ratio=0.1, max_iter=20), CLAN_TYPE
)
CV_FOREST = Candidate("forest", FOREST, CLAN_TYPE, standardize=True)
CV_LINEAR = Candidate(
    "linear",
    Linear(reg=0.1, l1_ratio=0.5, max_iter=100),
    MEMBER_TROPHIES,
    standardize=True,
)
CV_CANDIDATES = (CV_LOGISTIC, CV_FOREST, CV_LINEAR)


def with_max_bins(candidates: Sequence[Candidate], max_bins: int) -> list[Candidate]:
    """Return the candidates with each random forest's bin limit set to ``max_bins``."""
    return [
        (
            replace(candidate, learner=replace(candidate.learner, bins=max_bins))
            if isinstance(candidate.learner, Forest)
            else candidate
        )
        for candidate in candidates
    ]
