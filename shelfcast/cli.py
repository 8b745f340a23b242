"""The command line: ``python -m shelfcast <job> --input <folder> --storage <folder>``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfcast.batches import Biweek
from shelfcast.errors import PipelineError
from shelfcast.models.boosting import Learner
from shelfcast.models.ensemble import EnsembleSettings
from shelfcast.plans import bootstrap, evaluation, preprocess, training
from shelfcast.plans.cycle import FAILED, LiveCycle
from shelfcast.runtime import session_builder
from shelfcast.sources import export, tables, uploads
from shelfcast.sources.files import Location
from shelfcast.sources.lake import Lake
from shelfcast.sources.landing import Landing
from shelfcast.streaming.arrivals import keep_job_queue, keep_progress
from shelfcast.streaming.records import keep_job_log, keep_metric_rollup, keep_registry
from shelfcast.streaming.sinks import with_rocksdb_state_store
from shelfcast.streaming.uploads import keep_live_sales, keep_series_means

log = logging.getLogger(__name__)

# Each stream's input table and the function that keeps its output current.
STREAMS = {
    "queue": ("object_events", keep_job_queue),
    "progress": ("object_events", keep_progress),
    "live-sales": ("daily_files", keep_live_sales),
    "series-means": ("daily_sales", keep_series_means),
    "job-log": ("job_log", keep_job_log),
    "registry": ("model_updates", keep_registry),
    "metrics": ("metric_points", keep_metric_rollup),
}


class Commands:
    """The jobs, bound to the parsed arguments. A method's docstring is its help text."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.spark = session_builder(f"shelfcast {args.job}").getOrCreate()
        self.lake = Lake(Location(self.spark, args.storage), args.environment)

    def _table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.args.input, name)

    def _stream(self, name: str) -> DataFrame:
        return tables.stream_table(
            with_rocksdb_state_store(self.spark), self.args.input, name
        )

    def _landing(self) -> Landing | None:
        return (
            Landing(Location(self.spark, self.args.landing))
            if self.args.landing
            else None
        )

    def _rules(self) -> DataFrame:
        return tables.read_rules(self.spark, self.args.input)

    def _biweek(self) -> Biweek:
        return Biweek(self.args.year, self.args.biweek)

    def _settings(self) -> EnsembleSettings:
        size = {"n_estimators": self.args.trees, "max_depth": self.args.depth}
        return EnsembleSettings().with_trees(**size)

    def bootstrap(self) -> None:
        """Train the first models on the history. Resumes where an earlier run stopped."""
        bootstrap.run_bootstrap(
            self.lake, self.args.input, self.args.through, self._settings()
        )

    def cycle(self) -> None:
        """Take in new uploads, then preprocess, evaluate and retrain each complete biweek."""
        cycle = LiveCycle(
            self.lake, self._table("stores"), self._rules(), self._settings()
        )
        outcomes = cycle.run(self._landing() or self._stream("daily_files"))
        failures = outcomes.filter(outcomes.status == FAILED).count()
        if failures:
            raise PipelineError(
                f"{failures} stages have failed; see {self.lake.cycle.root}"
            )

    def preprocess(self) -> None:
        """Build the subprime table of a payload's biweek, or of all complete biweeks."""
        files = self._landing() or uploads.live_uploads(self._table("daily_files"))
        stores = self._table("stores")
        if self.args.payload is None:
            preprocess.preprocess_backlog(self.lake, files, stores, only_complete=True)
        else:
            preprocess.preprocess_biweek(self.lake, files, stores, self.args.payload)

    def predict(self) -> None:
        """Store the predicted sales of every row of a processed biweek."""
        rows = evaluation.predict_biweek(self.lake, self._biweek(), self._rules()).rows
        table = self.lake.root / "predictions" / self._biweek().folder
        table.write_parquet(
            rows.select("date", "store_nbr", "family", "predicted_sales")
        )

    def evaluate(self) -> None:
        """Score the models that were in force before a biweek, and log the errors."""
        evaluation.evaluate_biweek(self.lake, self._biweek(), self._rules())

    def retrain_series(self) -> None:
        """Refit the prime transform and the series models on all data up to a biweek."""
        training.retrain_series_models(self.lake, self._biweek(), self._rules())

    def retrain_stack(self) -> None:
        """Retrain the ensemble on all data up to a biweek and put it in service."""
        training.retrain_stack_model(self.lake, self._biweek(), self._settings())

    def export_days(self) -> None:
        """Fill the daily landing folders below the storage from the sales export."""
        data = tables.read_retail_data(self.spark, self.args.input)
        report = export.export_days(data, self.lake.root, single_lines=True)
        unsold = report.filter(
            (report.status == export.NO_SALES) & (report.dataset == "train")
        )
        for row in unsold.select("date").collect():
            log.error("%s has no sales and got no files", row.date)

    def take_in(self) -> None:
        """Bring the typed table of all landed lines up to date, with bad lines set aside."""
        held = self._landing().take_in(self.lake.root / "landed")
        if n_bad := held.filter(held.bad_line.isNotNull()).count():
            log.warning("%d landed lines are bad and set aside", n_bad)

    def audit(self) -> None:
        """Check every upload and store its status, and its bad lines in quarantine."""
        folder = self.lake.root / "audit"
        report = uploads.audit_uploads(self._table("daily_files"), folder)
        (folder / "files").write_parquet(report)

    def stream(self) -> None:
        """Bring one of the streamed tables up to date."""
        source, keep = STREAMS[self.args.name]
        more = {"rules": self._rules()} if keep is keep_series_means else {}
        folder = self.lake.root / "streams" / self.args.name
        keep(self._stream(source), folder=folder, **more)


def _parser() -> argparse.ArgumentParser:
    common, biweek, trees, files = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument("--input", required=True, help="folder of the input tables")
    common.add_argument(
        "--storage", required=True, help="root of the deployment's storage"
    )
    common.add_argument(
        "--environment", default="dev", help="the deployment's name in its logs"
    )
    biweek.add_argument("--year", type=int, required=True)
    biweek.add_argument(
        "--biweek", type=int, required=True, choices=range(1, 25), metavar="1..24"
    )
    trees.add_argument(
        "--trees", type=int, default=Learner.n_estimators, help="trees per learner"
    )
    trees.add_argument(
        "--depth", type=int, default=Learner.max_depth, help="depth of each tree"
    )
    files.add_argument(
        "--landing", help="read uploads from [feed=<id>/]raw/daily/ below this root"
    )

    parser = argparse.ArgumentParser(prog="shelfcast")
    jobs = parser.add_subparsers(dest="job", required=True)

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        job = jobs.add_parser(name, help=command.__doc__, parents=[common, *options])
        job.set_defaults(command=command)
        return job

    add(Commands.bootstrap, trees).add_argument(
        "--through",
        choices=bootstrap.STEPS,
        default=bootstrap.STEPS[-1],
        help="last step to run",
    )
    add(Commands.cycle, files, trees)
    add(Commands.preprocess, files).add_argument(
        "--payload", help="JSON payload of a queued job"
    )
    add(Commands.predict, biweek)
    add(Commands.evaluate, biweek)
    add(Commands.retrain_series, biweek)
    add(Commands.retrain_stack, biweek, trees)
    add(Commands.export_days)
    add(Commands.take_in).add_argument(
        "--landing", required=True, help="root of the landed files"
    )
    add(Commands.audit)
    add(Commands.stream).add_argument("name", choices=STREAMS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.command(Commands(args))
    except PipelineError as error:
        log.error("%s", error)
        return 1
    return 0
