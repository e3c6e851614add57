"""Run a stage of the credit-default lake, or several in order."""

import argparse
import logging
from collections.abc import Sequence

from creditloom.errors import CreditloomError
from creditloom.models.scorer import FILL_MODES
from creditloom.monitoring.history import DRIFT_MODES
from creditloom.plans.runs import STAGE_NAMES, RunSettings, run
from creditloom.session import build_session
from creditloom.sources.lake import Lake

log = logging.getLogger("creditloom")


def parse_arguments(argv: Sequence[str] | None = None) -> tuple[str, str, RunSettings]:
    """Return the lake root, stage name and run settings. Exits on invalid arguments before Spark starts."""
    defaults = RunSettings()
    parser = argparse.ArgumentParser(
        prog="creditloom",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add(
        "--stage",
        choices=STAGE_NAMES,
        default="all",
        help="'all' is bronze to gold, 'monthly' goes on to monitor",
    )
    add(
        "--start",
        help=f"a day in the first month; else {defaults.months.first} for data, and any for models",
    )
    add(
        "--end",
        help=f"a day in the last month; else {defaults.months.last} for data, and any for models",
    )
    add("--mob", type=int, default=defaults.mob, help="the label horizon in months")
    add("--raw-dir", default="data", help="the folder of the CSV exports")
    add(
        "--multiline",
        action="store_true",
        help="allow line breaks in quoted values; files are then not split",
    )
    add("--lake", default="datamart", help="the root folder of the lake")
    add(
        "--strict",
        action="store_true",
        help="hide customer records dated after the snapshot from its features",
    )
    add(
        "--fill",
        choices=FILL_MODES,
        default=defaults.fill,
        help="whose medians fill the gaps when scoring",
    )
    add(
        "--threshold",
        type=float,
        default=defaults.threshold,
        help="the score from which a default is predicted",
    )
    add(
        "--drift-mode",
        choices=DRIFT_MODES,
        default=defaults.drift_mode,
        help="the month that drift is measured against",
    )
    add(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before the monthly run retries a failed stage",
    )

    options = vars(parser.parse_args(argv))
    try:
        return options.pop("lake"), options.pop("stage"), RunSettings(**options)
    except ValueError as error:
        parser.error(str(error))


def main(argv: Sequence[str] | None = None) -> int:
    root, stage, settings = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        run(Lake(build_session(), root), stage, settings)
    except CreditloomError as error:
        log.error("%s", error)
        return 1
    return 0
