"""Test that models match NumPy reference implementations and, once trained, beat naive baselines on held-out data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from frostline.models import autoencoder, forecaster, lstm
from frostline.models.autoencoder import Autoencoder
from frostline.models.forecaster import DemandForecaster
from frostline.models.inventory import load_inventory_model
from frostline.models.scaling import MinMaxScale
from frostline.models.training import TrainingSchedule
from frostline.models.weights import read_weights
from frostline.operators.demand import WINDOW_FEATURES_OLDEST_FIRST
from frostline.operators.orders import ORDER_FEATURES
from frostline.plans import models, models_sql, stock_sql, streams
from frostline.plans.common_sql import CONFIRMED, LEDGER, LIVE_LEDGER
from frostline.session import REPLAY_BYTES_PER_CORE
from tests.support import (
    assert_same_rows,
    run_sql,
    create_isolated_session,
    to_sorted_tuples,
)

FEATURES = list(ORDER_FEATURES)
INPUTS = list(WINDOW_FEATURES_OLDEST_FIRST)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_training(monkeypatch):
    """Provide a query runner that keeps the initial weights and returns the result and the training example count."""

    def run(query, *args):
        example_counts = []

        def stub_train(examples, columns, weights, *_):
            example_counts.append(examples.groupBy().sum("count").first()[0])
            return weights

        with monkeypatch.context() as patch:
            for module in (autoencoder, forecaster):
                patch.setattr(module, "train", stub_train)
            return query(*args).toPandas(), sum(example_counts)

    return run


def query_to_pandas(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def load_forecaster(data_dir):
    """Load the stored demand model as a function that forecasts from a seven-day input window."""
    weights = query_to_pandas(
        data_dir,
        "FROM model_weights WHERE model_name = 'demand' AND least(row_no, col_no) >= 0",
    )
    tensors = defaultdict(lambda: np.zeros((40, 40)))
    for entry in weights.itertuples():
        tensors[entry.tensor][entry.row_no, entry.col_no] = entry.weight
    feature_min = tensors["low"][0, :4]
    feature_range = (tensors["high"] - tensors["low"])[0, :4]

    def sigmoid(values):
        return np.exp(-np.logaddexp(0, -values))

    def forecast(window):
        hidden_state = cell_state = np.zeros(8)
        for day_inputs in (
            np.array(window, dtype=float).reshape(7, 4) - feature_min
        ) / feature_range:
            gates = (
                day_inputs @ tensors["w1"][:4, :32]
                + hidden_state @ tensors["u"][:8, :32]
                + tensors["b1"][0, :32]
            )
            cell_state = sigmoid(gates[8:16]) * cell_state + sigmoid(
                gates[:8]
            ) * np.tanh(gates[16:24])
            hidden_state = sigmoid(gates[24:]) * np.tanh(cell_state)
        return (
            hidden_state @ tensors["w2"][:8, 0] + tensors["b2"][0, 0]
        ) * feature_range[0] + feature_min[0]

    return forecast


def fit_ridge_regression(windows):
    """Fit ridge regression by least squares with appended penalty rows and return a prediction function."""
    inputs = windows[INPUTS].to_numpy(float)
    target = windows.demand.to_numpy(float)
    mean = inputs.mean(0)
    std = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(0), np.inf)
    design_matrix = np.vstack(
        [(inputs - mean) / std, np.sqrt(0.01 * len(inputs)) * np.eye(len(INPUTS))]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.append(target - target.mean(), np.zeros(len(INPUTS)))
    )[0]
    return (
        lambda pdf: (pdf[INPUTS].to_numpy(float) - mean) / std @ coefficients
        + target.mean()
    )


def get_latest_input_windows(data_dir):
    """Return the latest date and the last seven days of inputs for each vaccine."""
    daily_stock = query_to_pandas(data_dir, stock_sql.DAILY_STOCK).sort_values(
        "event_date"
    )
    daily_stock["inputs"] = [
        [day.demand, day.stock, day.stock / 15, day.order_count]
        for day in daily_stock.itertuples()
    ]
    windows = {
        vaccine_id: group[-7:]
        for vaccine_id, group in daily_stock.groupby("vaccine_id")
        if len(group) >= 7
    }
    return {
        vaccine_id: (window.event_date.max(), window.inputs.tolist())
        for vaccine_id, window in windows.items()
    }


def test_pca_anomaly_scores_match_reference(spark, data_dir):
    orders = query_to_pandas(data_dir, models_sql.ORDER_FEATURES)
    complete_orders = orders[FEATURES].dropna()
    centred = (orders[FEATURES] - complete_orders.mean()) / (
        complete_orders.max() - complete_orders.min()
    )
    components = np.linalg.svd(centred.dropna(), full_matrices=False).Vh[:2]
    scores = np.abs(centred.to_numpy() @ (np.eye(4) - components.T @ components)).mean(
        axis=1
    )
    expected = pa.table(
        {
            "message_id": orders.message_id,
            "delivery_anomaly": pa.array(scores, from_pandas=True),
        }
    )
    assert_same_rows(models.delivery_anomaly(spark, data_dir).toArrow(), expected, 1e-8)


def test_week_ahead_forecast_matches_reference(spark, data_dir):
    forecast, expected = load_forecaster(data_dir), []
    for vaccine_id, (last_day, window) in get_latest_input_windows(data_dir).items():
        for horizon in range(1, 8):
            demand = forecast(window)
            expected.append(
                (
                    vaccine_id,
                    horizon,
                    last_day + timedelta(horizon),
                    pytest.approx(demand),
                )
            )
            window = [*window[1:], [demand, *window[-1][1:3], window[0][3]]]
    assert to_sorted_tuples(models.demand_forecast_week(spark, data_dir)) == expected


def test_stockout_forecast_matches_reference(spark, data_dir):
    forecasts = to_sorted_tuples(models.demand_forecast_week(spark, data_dir))
    expected = []
    for vaccine_id, (_, window) in get_latest_input_windows(data_dir).items():
        stock = window[-1][1]
        total_demand = 0
        stockout_date = None
        for _, _, day, demand in (row for row in forecasts if row[0] == vaccine_id):
            total_demand += max(demand, 0)
            stockout_date = stockout_date or (day if total_demand > stock else None)
        expected.append(
            (
                vaccine_id,
                stock,
                pytest.approx(total_demand),
                stockout_date,
                pytest.approx(max(total_demand - stock, 0)),
            )
        )
    assert to_sorted_tuples(models.stockout_forecast(spark, data_dir)) == expected


def test_backtest_metrics_match_reference(spark, data_dir):
    windows = query_to_pandas(data_dir, models_sql.DEMAND_FEATURES)
    stored_model = load_forecaster(data_dir)
    expected = []
    for week_start in (date(2024, 2, 19), date(2024, 2, 26), date(2024, 3, 4)):
        test_week = windows[
            windows.event_date.between(week_start, week_start + timedelta(6))
        ]
        forecasts = {
            "previous_day": test_week.demand_1,
            "ridge": fit_ridge_regression(windows[windows.event_date < week_start])(
                test_week
            ),
            "stored": np.array(
                [stored_model(window) for window in test_week[INPUTS].to_numpy()]
            ),
            "week_before": test_week.demand_7,
        }
        for method, forecast in forecasts.items():
            error = forecast - test_week.demand.astype(float)
            metrics = map(
                pytest.approx, (error.abs().mean(), np.sqrt((error**2).mean()))
            )
            expected.append((week_start, method, len(test_week), *metrics))
    assert to_sorted_tuples(models.demand_backtest(spark, data_dir)) == expected


def test_forecasts_for_archived_additions_match_reference(spark, sample_dir):
    windows = query_to_pandas(sample_dir, models_sql.DEMAND_FEATURES)
    additions = query_to_pandas(
        sample_dir,
        f"WITH RECURSIVE {LEDGER} SELECT vaccine_id, seq, stock, ts::DATE AS event_date FROM ledger WHERE kind = 0",
    )
    additions = additions.merge(windows, how="left").sort_values(["vaccine_id", "seq"])
    expected = fit_ridge_regression(windows)(
        additions.assign(
            inventory_1=additions.stock, delivery_time_1=additions.stock / 15
        )
    )
    assert (expected - additions.demand).abs().mean() < (
        windows.demand.mean() - additions.demand
    ).abs().mean()

    predictions_df = models.inventory_predictions(spark, sample_dir)
    for df in (models.predict_demand(spark, sample_dir), predictions_df):
        np.testing.assert_allclose(
            df.orderBy("warehouse_id", "seq").toPandas().predicted_demand,
            expected,
            atol=1e-6,
        )
    scores = predictions_df.select(
        "warehouse_id", "seq", "stock", "anomaly_score"
    ).toArrow()
    assert_same_rows(scores, run_sql(sample_dir, models_sql.INVENTORY_ANOMALY))


def test_live_additions_are_scored_by_models_fitted_on_the_archive(spark, data_dir):
    additions = query_to_pandas(
        data_dir,
        f"WITH RECURSIVE {LIVE_LEDGER} FROM live_ledger WHERE kind = 0 ORDER BY message_id, slot",
    )
    stock_levels = query_to_pandas(data_dir, models_sql.INVENTORY_ANOMALY)
    mean_stock = additions.vaccine_id.map(
        stock_levels.groupby("warehouse_id").stock.mean()
    )
    windows = {
        vaccine_id: np.ravel(window)
        for vaccine_id, (_, window) in get_latest_input_windows(data_dir).items()
    }
    additions[INPUTS] = np.array(
        [
            windows.get(vaccine_id, np.full(len(INPUTS), np.nan))
            for vaccine_id in additions.vaccine_id
        ]
    )
    ridge_model = fit_ridge_regression(
        query_to_pandas(data_dir, models_sql.DEMAND_FEATURES)
    )
    forecasts = ridge_model(
        additions.assign(
            inventory_1=additions.stock, delivery_time_1=additions.stock / 15
        )
    )

    small_batch_session = create_isolated_session(
        spark,
        {REPLAY_BYTES_PER_CORE.key: 60_000 // spark.sparkContext.defaultParallelism},
    )
    scored = (
        streams.inventory_predictions_stream(small_batch_session, data_dir)
        .orderBy("message_id", "slot")
        .toPandas()
    )
    exact_match_columns = ["message_id", "slot", "vaccine_id", "stock"]
    np.testing.assert_array_equal(
        scored[exact_match_columns], additions[exact_match_columns]
    )
    np.testing.assert_allclose(
        scored.anomaly_score,
        (additions.stock - mean_stock).abs() / np.ptp(stock_levels.stock),
    )
    np.testing.assert_allclose(scored.predicted_demand, forecasts, rtol=1e-6)


def test_trained_delivery_model_halves_mean_baseline_error(
    spark, sample_dir, without_training
):
    orders = query_to_pandas(
        sample_dir,
        f"WITH {CONFIRMED} FROM confirmed WHERE complete ORDER BY message_id",
    )
    train_set = orders[orders.ts < "2024-03-04"][FEATURES]
    test_set = orders[orders.ts >= "2024-03-04"][FEATURES]
    feature_range = train_set.max() - train_set.min()

    scored = (
        models.delivery_autoencoder_training(spark, sample_dir)
        .orderBy("message_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        scored[FEATURES], (test_set - train_set.min()) / feature_range
    )
    errors = (
        scored[FEATURES].to_numpy()
        - scored[[f"{name}_out" for name in FEATURES]].to_numpy()
    )
    np.testing.assert_allclose(scored.delivery_anomaly, np.abs(errors).mean(axis=1))
    assert (
        scored.delivery_anomaly.mean()
        <= ((test_set - train_set.mean()) / feature_range).abs().mean(axis=None) / 2
    )

    untrained, example_count = without_training(
        models.delivery_autoencoder_training, spark, sample_dir
    )
    assert example_count == len(train_set)
    assert scored.delivery_anomaly.mean() < 0.9 * untrained.delivery_anomaly.mean()


def test_inventory_model_trains_on_all_stock_levels_and_flags_outliers(
    spark, sample_dir, tmp_path, without_training
):
    scored = models.inventory_autoencoder_training(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert scored.anomaly_score.median() < 0.05

    untrained, example_count = without_training(
        models.inventory_autoencoder_training, spark, sample_dir
    )
    train_set = query_to_pandas(
        sample_dir,
        f"WITH RECURSIVE {LEDGER} FROM ledger WHERE kind = 0 AND ts < '2024-03-04'",
    )
    assert example_count == len(train_set)
    assert scored.anomaly_score.mean() < untrained.anomaly_score.mean()
    assert scored.anomaly_score.median() < 0.5 * untrained.anomaly_score.median()

    model = load_inventory_model(read_weights(spark, str(tmp_path / "model_weights")))
    outliers_df = spark.createDataFrame([(-(10**7),), (10**7,)], "stock BIGINT")
    assert all(
        score >= 0.5
        for (score,) in to_sorted_tuples(model.score(outliers_df, "score"), "score")
    )


def test_trained_lstm_beats_previous_day_baseline_and_supports_live_inference(
    spark, large_sample_dir, tmp_path, without_training
):
    forecasts = models.demand_lstm_training(
        spark, large_sample_dir, str(tmp_path)
    ).toArrow()
    held_out_sql = f"""SELECT vaccine_id, event_date, demand, demand_1 AS baseline
                   FROM ({models_sql.DEMAND_FEATURES}) WHERE event_date >= '2024-03-04'"""
    assert_same_rows(
        forecasts.drop_columns("predicted_demand"),
        run_sql(large_sample_dir, held_out_sql),
    )
    forecasts_pdf = forecasts.to_pandas()
    assert np.isfinite(forecasts_pdf.predicted_demand).all()
    mae = (forecasts_pdf.predicted_demand - forecasts_pdf.demand).abs().mean()
    assert mae < 0.8 * (forecasts_pdf.baseline - forecasts_pdf.demand).abs().mean()
    untrained, _ = without_training(
        models.demand_lstm_training, spark, large_sample_dir
    )
    assert mae < 0.95 * (untrained.predicted_demand - untrained.demand).abs().mean()

    model = DemandForecaster.load(read_weights(spark, str(tmp_path / "model_weights")))
    prediction_df = spark.range(500, 501).select(model.given_stock("id"))
    assert to_sorted_tuples(prediction_df) == [
        (pytest.approx(forecasts_pdf.demand.mean(), rel=0.5),)
    ]


def test_trained_weights_are_independent_of_partitioning(spark):
    initial_model = Autoencoder.projecting(
        ["id"],
        MinMaxScale(np.zeros(1), np.full(1, 9000)),
        [0.5],
        np.array([[0.7, 1.5]]),
    )
    examples_df = spark.range(9000).selectExpr("id", "1 + id % 7 AS count")
    single_partition_layers, multi_partition_layers = (
        initial_model.trained_on(
            examples_df.repartition(n), TrainingSchedule(8, 0.01)
        ).layers
        for n in (1, 7)
    )
    np.testing.assert_equal(single_partition_layers, multi_partition_layers)
    assert (single_partition_layers["w1"] != initial_model.layers["w1"]).all()


def assert_gradient(loss, layers, gradient):
    rng = np.random.default_rng(2)
    for name, matrix in layers.items():
        step = 1e-7 * rng.normal(size=matrix.shape)
        loss_delta = loss({**layers, name: matrix + step}) - loss(
            {**layers, name: matrix - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient[name] * step).sum(), rel=1e-4
        ), name


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    sequences = rng.normal(size=(9, 7, 4))
    targets = rng.normal(size=9)
    sample_weights = rng.uniform(size=9)
    layers = lstm.initialize_layers(4, 3, 0.0)
    gradient = lstm.absolute_error_gradient(layers, sequences, targets, sample_weights)
    assert_gradient(
        lambda weights: sample_weights @ np.abs(lstm.run(weights, sequences) - targets),
        layers,
        gradient,
    )


def test_autoencoder_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    values = rng.uniform(size=(9, 3))
    sample_weights = rng.uniform(size=9)
    identity_scale = MinMaxScale(np.zeros(3), np.ones(3))
    model = Autoencoder.projecting(
        ["a", "b", "c"], identity_scale, values.mean(0), rng.normal(size=(3, 2))
    )

    def loss(layers):
        reconstruction = (
            np.tanh(values @ layers["w1"] + layers["b1"]) @ layers["w2"] + layers["b2"]
        )
        return sample_weights @ np.abs(reconstruction - values).sum(1)

    assert_gradient(
        loss, model.layers, model.gradient(model.layers, values, sample_weights)
    )
