"""Step outcomes and the persistent journal used to resume interrupted runs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import SparkSession

from claimflow.quality.checks import PASS, WARN
from claimflow.session import run_concurrently
from claimflow.sources.files import RecordLog
from claimflow.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILT = "BUILT"
NOT_DELIVERED = "NOT_DELIVERED"
SKIPPED = "SKIPPED"
ERROR = "ERROR"


@dataclass(frozen=True)
class Outcome:
    """Result of a step: BUILT, NOT_DELIVERED, SKIPPED or ERROR; for tests, PASS, WARN or FAIL."""

    status: str
    rows: int | None = None
    detail: dict = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        """Whether downstream steps can run."""
        return self.status in (BUILT, NOT_DELIVERED, PASS, WARN)


Step = Callable[[], Outcome]


class StepError(RuntimeError):
    """Raised when step errors abort a run. Holds the error messages keyed by step name."""


def run_independent_steps(
    spark: SparkSession, steps: Mapping[str, Step]
) -> dict[str, Outcome]:
    """Run steps concurrently. An exception becomes an ERROR outcome and doesn't stop the others."""

    def run_step(name: str) -> Outcome:
        try:
            outcome = steps[name]()
        except Exception as error:
            log.exception("%s failed", name)
            return Outcome(ERROR, detail={"error": f"{type(error).__name__}: {error}"})
        log.info(
            "%s: %s, %s rows %s",
            name,
            outcome.status,
            outcome.rows,
            outcome.detail or "",
        )
        return outcome

    outcomes = run_concurrently(spark, [partial(run_step, name) for name in steps])
    return dict(zip(steps, outcomes, strict=True))


def errors(outcomes: Mapping[str, Outcome]) -> dict[str, str]:
    """Return the error message of each step with ERROR status."""
    return {
        name: result.detail["error"]
        for name, result in outcomes.items()
        if result.status == ERROR
    }


def combine_outcomes(outcomes: Mapping[str, Outcome]) -> Outcome:
    """Combine per-dataset outcomes into a stage outcome, raising ``StepError`` on any error.

    ``detail`` maps each dataset to its row count, or to its status (e.g. NOT_DELIVERED) if none.
    """
    if step_errors := errors(outcomes):
        raise StepError(step_errors)
    detail = {
        name: result.status if result.rows is None else result.rows
        for name, result in outcomes.items()
    }
    return Outcome(BUILT, sum(result.rows or 0 for result in outcomes.values()), detail)


class RunJournal:
    """Tracks one attempt at a run, skipping steps that succeeded in earlier attempts.

    If ``stop_after`` is set, no step after the named one is started.
    """

    def __init__(
        self, warehouse: Warehouse, run_id: str, stop_after: str | None = None
    ):
        self._spark = warehouse.spark
        self._log = RecordLog(warehouse.spark, f"{warehouse.location}/_runs/{run_id}")
        self._entries = self._log.last_number()
        self._stop_after = stop_after
        self.stopped = False
        # `outcomes` covers the whole run; `attempted` covers only the current attempt.
        self.outcomes = {
            name: Outcome(**o) for name, o in self._log.read(self._entries).items()
        }
        self.attempted: dict[str, Outcome] = {}

    def finished(self, *names: str) -> bool:
        """Return whether all named steps succeeded in this or an earlier attempt."""
        return all(
            name in self.outcomes and self.outcomes[name].succeeded for name in names
        )

    def run(
        self,
        steps: Mapping[str, Step],
        needs: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Run the independent steps that have not yet succeeded and record their outcomes.

        A step is skipped unless all its dependencies in ``needs`` have succeeded. A step that
        errors is retried once; a second error aborts the run with ``StepError``.
        """
        names = [] if self.stopped else list(steps)
        if self._stop_after in names:
            names, self.stopped = names[: names.index(self._stop_after) + 1], True
        results = {name: Outcome(SKIPPED) for name in names if not self.finished(name)}
        ready = [
            name for name in results if self.finished(*(needs or {}).get(name, ()))
        ]

        results |= run_independent_steps(
            self._spark, {name: steps[name] for name in ready}
        )
        results |= run_independent_steps(
            self._spark, {name: steps[name] for name in errors(results)}
        )
        self._record(results)
        if step_errors := errors(results):
            raise StepError(step_errors)

    def _record(self, results: dict[str, Outcome]) -> None:
        self.attempted |= results
        if self.outcomes | results != self.outcomes:
            self.outcomes |= results
            self._entries += 1
            self._log.write(
                self._entries, {name: asdict(o) for name, o in self.outcomes.items()}
            )
