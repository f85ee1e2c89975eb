"""Test model version rollouts triggered by configuration and by retraining."""

from datetime import timedelta

import pytest

from frostline.jobs import supply_chain
from frostline.jobs.model_refresh import model_refresh
from frostline.models.retraining import Trial
from frostline.models.rollout import LOADERS
from frostline.models.weights import save_weights
from frostline.plans import models, streams
from frostline.plans.common_sql import CONFIRMED, LEDGER, LIVE_LEDGER
from frostline.plans.jobs import STOCK_TOPICS
from frostline.session import REPLAY_BYTES_PER_CORE, run_concurrently
from frostline.sources.tables import SCHEMAS, Tables
from frostline.streaming.replay import StreamReplay
from tests.broker import run_until_caught_up, running
from tests.support import (
    assert_same_rows,
    run_sql,
    create_isolated_session,
    to_sorted_tuples,
)


def test_trained_model_is_deployed_by_config_change_alone(broker, sample_dir, tmp_path):
    scored_row = models.inventory_autoencoder_training(
        broker.deployment.spark, sample_dir, str(tmp_path / "new")
    ).first()
    broker.delivery(0, scored_row.stock)
    (original_row,) = run_until_caught_up(
        supply_chain.orders_and_stock, broker.deployment, final=True
    ).collect()

    broker.delivery(1, 0)
    v2_deployment = broker.configured(
        f'models.inventory = [{{ path = "{tmp_path}/new/model_weights", version = 2 }}]'
    )
    v1_row, v2_row = sorted(
        run_until_caught_up(
            supply_chain.orders_and_stock, v2_deployment, final=True
        ).collect()
    )
    assert (
        v1_row == original_row
        and v1_row.anomaly_score
        != v2_row.anomaly_score
        == pytest.approx(scored_row.anomaly_score)
    )
    assert (v2_row.model_version, v2_row.stock, v2_row.predicted_demand) == (
        2,
        v1_row.stock,
        v1_row.predicted_demand,
    )


def test_rollout_rejects_weights_path_of_different_model(broker, tmp_path):
    save_weights(
        broker.deployment.spark, str(tmp_path / "other"), {"demand": {"b2": [1.0]}}
    )
    with pytest.raises(ValueError, match="other models than delivery"):
        broker.configured(f'models.delivery = "{tmp_path}/other"').rollout("delivery")


@pytest.fixture
def stale_dir(sample_dir, awkward_dir, tmp_path):
    """Provide the sample tables with random model weights, so retraining can improve all three models."""
    for name in SCHEMAS:
        source_dir = awkward_dir if name == "model_weights" else sample_dir
        (tmp_path / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
    return str(tmp_path)


def test_refresh_is_independent_of_batch_size_and_improves_every_model(
    spark, stale_dir
):
    replay = StreamReplay(Tables(spark, stale_dir), STOCK_TOPICS)

    def compute_scores(batch_bytes):
        if batch_bytes is None:
            return replay.run(model_refresh(replay.deployment, every_days=7)).toArrow()
        conf = {
            REPLAY_BYTES_PER_CORE.key: batch_bytes
            // spark.sparkContext.defaultParallelism
        }
        return streams.model_refresh_stream(
            create_isolated_session(spark, conf), stale_dir
        ).toArrow()

    scores, *rebatched_results = run_concurrently(
        spark, compute_scores, [None, 130_000, 50_000]
    )
    for rebatched_scores in rebatched_results:
        assert_same_rows(rebatched_scores, scores)
    expected_sql = f"""WITH RECURSIVE {LIVE_LEDGER}
        SELECT message_id, slot, model_name, (week(received_at) - 10)::INTEGER AS model_version, scored FROM (
            SELECT message_id, 0 AS slot, 'delivery' AS model_name, received_at, complete AS scored FROM live_confirmed
            UNION ALL SELECT message_id, slot, unnest(['inventory', 'demand']), received_at, true
            FROM live_ledger WHERE kind = 0)"""
    score_keys = scores.select(["message_id", "slot", "model_name", "model_version"])
    assert_same_rows(
        score_keys.append_column("scored", scores["score"].is_valid()),
        run_sql(stale_dir, expected_sql),
    )

    trial_errors = [
        replay.deployment.store("model_refresh/models").notes(version)["errors"]
        for version in (2, 3)
    ]
    for name in LOADERS:
        first_errors = next(
            errors[name]
            for errors in trial_errors
            if errors[name]["current"] is not None
        )
        assert first_errors["candidate"] < first_errors["current"], name


def test_running_job_retrains_on_all_movements_including_old_and_extreme(
    broker, awkward_dir
):
    job = model_refresh(broker.deployment)
    seconds_per_day = timedelta(days=1).total_seconds()
    with running(job) as wait_until:
        broker.delivery(0, 10**9)
        broker.order(1, 3)
        wait_until(lambda: job.result().count() == 3)
        broker.order(100 * seconds_per_day, 3)
        wait_until(lambda: job.result().count() == 4)
    assert to_sorted_tuples(
        job.result().where("slot = 0"), "message_id", "model_version"
    ) == [(2, 1), (3, 2)]

    example_counts = broker.deployment.store("model_refresh/models").notes()["examples"]
    additions = run_sql(
        awkward_dir, f"WITH RECURSIVE {LEDGER} FROM ledger WHERE kind = 0"
    )
    orders = run_sql(awkward_dir, f"WITH {CONFIRMED} FROM confirmed WHERE complete")
    assert example_counts["inventory"] == {
        "training": len(additions) + 1,
        "held_out": 0,
    }
    assert example_counts["delivery"] == {"training": len(orders) + 1, "held_out": 0}


@pytest.mark.parametrize(
    "errors, winner", [((2.0, 1.0), "new"), ((1.0, 1.0), "old"), ((None, None), "old")]
)
def test_candidate_is_promoted_only_when_error_is_lower(errors, winner):
    assert Trial("old", "new", *errors).winner == winner
