"""Pipeline step models.

A step model is an ordered, immutable list of ``(from_state, to_state)``
pairs.  The steps need not form a chain.  Every column expression, label and
report row that depends on the steps is derived from the model, so a model
read from a table (``step_model``) and the built-in default behave alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# The twelve states of a document-processing run, in their normal order.
PIPELINE_STATES: tuple[str, ...] = (
    "NEW",
    "QUEUED_FOR_PROCESSING",
    "PRE_PROCESSING",
    "FILE_TO_TIFF_CONVERSION_PROCESSING",
    "FILE_TO_TIFF_CONVERSION_FINISHED",
    "OCR_PROCESSING",
    "OCR_FINISHED",
    "PRE_PROCESSING_FINISHED",
    "PIPELINE_PROCESSING",
    "PIPELINE_FINISHED",
    "POST_PROCESSING",
    "DOCUMENT_PROCESSED",
)

# The processing span: from entering pre-processing to the pipeline finishing.
SPAN_START = "PRE_PROCESSING"
SPAN_END = "PIPELINE_FINISHED"

# The state that marks a finished run.
FINAL_STATE = "DOCUMENT_PROCESSED"


@dataclass(frozen=True)
class Step:
    step_no: int
    from_state: str
    to_state: str

    @property
    def label(self) -> str:
        """``A.FROM -> TO``: the step letter, a dot and both states."""
        return f"{step_letter(self.step_no)}.{self.from_state} -> {self.to_state}"

    @property
    def plain_label(self) -> str:
        return f"{self.from_state} -> {self.to_state}"

    @property
    def column_name(self) -> str:
        """Wide-table column name ``FROM____TO``."""
        return f"{self.from_state}____{self.to_state}"


def step_letter(step_no: int) -> str:
    """Letter whose position in the alphabet is ``step_no`` (1 = A)."""
    return chr(64 + step_no)


@dataclass(frozen=True)
class StepModel:
    steps: tuple[Step, ...]

    @classmethod
    def chain(cls, states) -> "StepModel":
        """Pair each state with the next one: step k goes from state k to k + 1."""
        states = tuple(states)
        return cls(tuple(Step(i + 1, a, b) for i, (a, b) in enumerate(zip(states, states[1:]))))

    @classmethod
    def from_pairs(cls, pairs) -> "StepModel":
        return cls(tuple(Step(i + 1, a, b) for i, (a, b) in enumerate(pairs)))

    @property
    def states(self) -> tuple[str, ...]:
        """Every state the model names, in first-mention order."""
        seen: dict[str, None] = {}
        for s in self.steps:
            seen.setdefault(s.from_state)
            seen.setdefault(s.to_state)
        return tuple(seen)

    def __len__(self) -> int:
        return len(self.steps)

    def to_frame(self, spark) -> DataFrame:
        """The model as a small DataFrame (step_no, step, from_state, to_state)."""
        return spark.createDataFrame(
            [(s.step_no, s.label, s.from_state, s.to_state) for s in self.steps],
            "step_no int, step string, from_state string, to_state string",
        )


DEFAULT_MODEL = StepModel.chain(PIPELINE_STATES)

