"""The passes that prepare a forest's training examples run concurrently."""

from threading import Barrier

from millwright.models import forest, preprocessing
from tests.noisy import noisy_features


def test_class_check_scaling_and_category_indexing_run_concurrently(spark, monkeypatch):
    barrier = Barrier(3, timeout=30)

    def patch_with_barrier(module, name):
        original = getattr(module, name)

        def wait_then_call(*args):
            barrier.wait()
            return original(*args)

        monkeypatch.setattr(module, name, wait_then_call)

    patch_with_barrier(forest, "require_both_classes")
    patch_with_barrier(preprocessing, "scaler_statistics")
    patch_with_barrier(preprocessing, "category_slots")
    examples = forest.ForestClassifier.examples(*noisy_features(spark), 500)
    assert examples.vectors.count() == examples.row_count == 500
    assert examples.preprocessor.category_counts == {"machine_id": 20, "shift_name": 3}
