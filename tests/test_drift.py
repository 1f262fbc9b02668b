from stintwise import rules
from stintwise.queries import modelling


def test_drift_report_materializes_only_required_columns(spark, monkeypatch):
    required_cols = [
        "team",
        "season",
        *rules.NUMERIC_FEATURES,
        *rules.CATEGORICAL_FEATURES,
    ]
    all_teams_df = spark.range(1).selectExpr(
        *[f"'x' AS {name}" for name in [*required_cols, "race_name", "circuit_name"]]
    )
    monkeypatch.setattr(modelling, "load_race_sources", lambda *_: None)
    monkeypatch.setattr(modelling, "all_teams_table", lambda _: all_teams_df)
    monkeypatch.setattr(modelling.drift, "learn_preprocessing", lambda *_: None)
    monkeypatch.setattr(modelling.drift, "drift_report", lambda df, folder, by: df)
    parquet_path, *_ = modelling.feature_drift_report(spark, "").inputFiles()
    assert spark.read.parquet(parquet_path).columns == required_cols
