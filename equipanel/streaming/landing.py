"""Streaming ingestion of downloaded files into the observation store."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.catalog import Catalog
from equipanel.operators.sheets import sheet_observations
from equipanel.plans.harmonize import (
    block_codes,
    file_errors,
    report_problems,
    store_blocks,
)
from equipanel.session import checkpoint_df, get_checkpoint_dir
from equipanel.sources.filesystem import temporary_folder
from equipanel.sources.landing import (
    filter_candidate_files,
    decode_paths,
    read_landing,
    spread,
    find_superseded_paths,
)
from equipanel.sources.store import StreamingStore
from equipanel.streaming.job import CatalogStreamJob


class LandingStream(CatalogStreamJob):
    """Harmonizes incoming files into the store at `folder/store`, readable with `read_store`.

    A more preferred file supersedes the rows of an earlier one, even if it yields no rows itself.
    A less preferred file that arrives later is skipped without being decoded.

    The input stream either has `path` and `content` columns or comes from `watch_landing`. In the
    latter case, each micro-batch lists the directory and ingests the files not yet in the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        aliases: DataFrame | None,
    ) -> None:
        super().__init__(spark, folder, catalog)
        self.aliases = aliases
        self.store = StreamingStore(f"{folder}/store")

    def updates(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        seen_entries = self.store.ledger.read(self.spark, before=batch_id)
        landing = (
            updates.first().directory if "directory" in updates.columns else updates
        )
        files = filter_candidate_files(read_landing(self.spark, landing), self.catalog)
        entries = files.select(*self.store.ledger.schema.names)
        new_entries = checkpoint_df(
            entries.join(seen_entries, "path", "left_anti").distinct()
        )
        if new_entries.isEmpty() and batch_id not in self.store.rows.batches(
            self.spark
        ):
            return

        prior_candidates = seen_entries.join(
            new_entries, ["folder", "indicator_id"], "left_semi"
        )
        selected = new_entries.join(
            find_superseded_paths(prior_candidates.unionByName(new_entries)),
            "path",
            "left_anti",
        )
        with temporary_folder(
            self.spark, f"{get_checkpoint_dir(self.spark)}/blocks"
        ) as blocks_dir:
            blocks = store_blocks(
                decode_paths(spread(files), selected, "left_semi"), blocks_dir
            )
            report_problems(
                file_errors(blocks), f"{self.folder}/problems/batch={batch_id}"
            )
            codes = block_codes(blocks, self.aliases)
            self.store.rows.append(
                sheet_observations(blocks, self.catalog, codes), batch_id
            )
        self.store.ledger.upsert(new_entries, batch_id)

    def result(self) -> DataFrame:
        return self.store.read(self.spark)
