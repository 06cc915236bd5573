"""Test that different learner types are fitted concurrently on the same data."""

from threading import Barrier

from clanlens.models.linear import Linear
from clanlens.models.logistic import Logistic
from clanlens.models.validation import RowEvaluator
from clanlens.plans import presets
from clanlens.plans.inputs import read_clans_with_split
from clanlens.schema import CLAN_SPEC


def test_different_learner_types_fit_concurrently(spark, awkward_dir, monkeypatch):
    start_barrier = Barrier(2, timeout=60)
    for learner_cls in (Logistic, Linear):

        def fit_after_barrier(*args, original_fit=learner_cls.fit_together):
            start_barrier.wait()
            return original_fit(*args)

        monkeypatch.setattr(
            learner_cls, "fit_together", staticmethod(fit_after_barrier)
        )
    evaluator = RowEvaluator(read_clans_with_split(spark, awkward_dir), CLAN_SPEC)

    logistic, linear = evaluator.evaluate([presets.CV_LOGISTIC, presets.CV_LINEAR])

    assert 0 <= logistic.metrics["accuracy"] <= 1 and linear.metrics["rmse"] > 0
