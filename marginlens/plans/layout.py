"""Output paths for the pipeline stages."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputLayout:
    """The output paths of one run, all under ``root``."""

    root: str

    @property
    def fact_table(self) -> str:
        return f"{self.root}/fact_table"

    @property
    def cleaning_report(self) -> str:
        return f"{self.root}/cleaning_report.json"

    @property
    def analysis_note(self) -> str:
        return f"{self.root}/analysis/note.json"

    @property
    def memo(self) -> str:
        return f"{self.root}/executive_memo.md"

    def analysis_table(self, name: str) -> str:
        return f"{self.root}/analysis/{name}"

    def summary(self, name: str) -> str:
        return f"{self.root}/analysis/summaries/{name}"

    def chart_table(self, name: str) -> str:
        return f"{self.root}/charts/{name}"
