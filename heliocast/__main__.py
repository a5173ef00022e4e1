"""Command line: run a job of the forecasting workflow.

    python -m heliocast daily    --tables /data/solar --run-ts 2024-06-15T10:00
    python -m heliocast ingest   --tables /data/solar
    python -m heliocast forecast --tables /data/solar --run-ts 2024-06-15T10:00 --trees 50
    python -m heliocast tune     --tables /data/solar --trials 20 --rounds 200
    python -m heliocast report   --tables /data/solar --name seasonal_peak --out /data/out/peaks

With ``spark-submit`` the master and resources come from the submit
command; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging

from heliocast.constants import DEFAULT_RUN_TS
from heliocast.plans import datasets, forecast, ingest, meters, model, quality, tuning
from heliocast.session import build_session

REPORTS = {
    "site_capacity": datasets.site_capacity,
    "latest_weather": datasets.latest_weather,
    "prepare_training_set": datasets.prepare_training_set,
    "prepare_scoring_set": datasets.prepare_scoring_set,
    "label_coverage": datasets.label_coverage,
    "hourly_actuals": meters.hourly_actuals,
    "hourly_actuals_history": meters.hourly_actuals_history,
    "seasonal_peak": meters.seasonal_peak,
    "recent_peak": forecast.recent_peak,
    "forecast_ceiling": forecast.forecast_ceiling,
    "unbounded_scoring_sites": forecast.unbounded_scoring_sites,
    "alias_resolution": ingest.alias_resolution,
    "weather_rejects": ingest.weather_rejects,
    "weather_load_audit": ingest.weather_load_audit,
    "meter_data_quality": quality.meter_data_quality,
    "weather_versions": quality.weather_versions,
    "forecast_backtest": model.forecast_backtest,
}


def _run_ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="heliocast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["daily", "ingest", "forecast", "tune", "report"])
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--run-ts", type=_run_ts, default=DEFAULT_RUN_TS, help="run instant, ISO format")
    parser.add_argument("--trees", type=int, default=model.DEFAULT_TREES, help="trees per bagged model")
    parser.add_argument("--seed", type=int, default=model.DEFAULT_SEED)
    parser.add_argument("--trials", type=int, default=tuning.DEFAULT_TRIALS)
    parser.add_argument("--rounds", type=int, default=tuning.DEFAULT_ROUNDS)
    parser.add_argument("--timeout", type=float, default=tuning.DEFAULT_TIMEOUT)
    parser.add_argument("--forecast-table", help="append-only forecast table (default: under the work root)")
    parser.add_argument("--name", choices=sorted(REPORTS), help="report to write (job 'report')")
    parser.add_argument("--out", help="Parquet folder for the report (job 'report')")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    try:
        _run(spark, args, parser)
    finally:
        spark.stop()


def _run(spark, args, parser) -> None:
    if args.job == "ingest":
        rows = ingest.ingest_weather(spark, args.tables)
    elif args.job == "forecast":
        history = ingest.history_tables(spark, args.tables)
        rows = model.day_ahead_forecast(spark, history, args.run_ts, args.trees, args.seed,
                                        forecast_table=args.forecast_table)
    elif args.job == "daily":
        rows = model.daily_forecast_run(spark, args.tables, args.run_ts, args.trees, args.seed,
                                        forecast_table=args.forecast_table)
    elif args.job == "tune":
        rows = tuning.tune_model(spark, args.tables, args.trials, args.timeout, args.seed, args.rounds,
                                 run_ts=args.run_ts)
        print(json.dumps(rows.first().asDict(), default=str))
        return
    else:
        if not (args.name and args.out):
            parser.error("report needs --name and --out")
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return
    counts = rows.groupBy().agg({"*": "count"}).first()[0]
    print(json.dumps({"job": args.job, "rows": counts}))


if __name__ == "__main__":
    main()
