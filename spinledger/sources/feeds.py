"""Locate and read the input for each feed."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.grids import repartition_by_slice
from spinledger.runtime.folders import Folder
from spinledger.runtime.frames import create_empty_df, union_by_name
from spinledger.sources.documents import DecodeResult, decode_pdfs, decode_workbooks
from spinledger.sources.exports import parse_export_grid
from spinledger.sources.inputs import read_for_parsing, read_input
from spinledger.sources.landing import (
    ANY_EXTENSION,
    CSV,
    PDF,
    WORKBOOK_EXTENSIONS,
    has_extension,
)
from spinledger.sources.manifest import Manifest

# Landing folder and accepted file extensions for each built-in file feed.
BANK1_FOLDER = "bank1"
BILLS_FOLDER = "bank1_cartao"
SETTLEMENTS_FOLDER = "bank2"
BANK3_FOLDER = "bank3"
FEED_EXTENSIONS = {
    BANK1_FOLDER: WORKBOOK_EXTENSIONS + CSV,
    BILLS_FOLDER: PDF,
    SETTLEMENTS_FOLDER: CSV,
    BANK3_FOLDER: CSV,
}
FEED_FOLDERS = tuple(FEED_EXTENSIONS)

# Optional folder of files from mixed sources, which are routed by file name.
DOWNLOADS_FOLDER = "downloads"


@dataclass(frozen=True)
class Recorded:
    """Exposes ``landing_files`` through the ``Manifest`` read interface. Each row holds one complete text file."""

    listing: DataFrame

    def where(self, condition: Column) -> "Recorded":
        return Recorded(self.listing.where(condition))

    def whole_files(self, encoding: str = "UTF-8") -> DataFrame:
        return self.listing.withColumn("data", F.encode("content", encoding))

    def text_chunks(self, encoding: str = "UTF-8") -> DataFrame:
        return self.listing


@dataclass(frozen=True)
class FeedInputs:
    """Reads feed input from the landing folders under ``root``. A missing folder is an error.

    ``folders`` overrides a landing folder with one or more paths, such as ``{"bank2": "hdfs:///acquirer/reports"}``,
    and ``endings`` overrides its accepted file extensions.

    Input can also be replayed from the recorded tables ``landing_files``, ``sheet_rows``, ``bill_lines`` and
    ``api_pages``. If such a table exists under ``root``, it replaces the folders that have no path override.
    """

    spark: SparkSession
    root: str
    folders: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    endings: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := {*self.folders, *self.endings} - {
            *FEED_FOLDERS,
            DOWNLOADS_FOLDER,
        }:
            raise ValueError(f"unknown landing folders: {', '.join(sorted(unknown))}")

    def listing(self) -> DataFrame:
        """List the files in all landing folders recursively, without opening them."""
        return self._everywhere().listing

    def all_files(self) -> DataFrame:
        """Read all landing files, one row per file."""
        return self._everywhere().whole_files()

    def all_csv_files(self) -> DataFrame:
        """Read all landing CSV files in the format that ``parse_csv_grid`` expects."""
        return self._everywhere().where(has_extension(CSV)).text_chunks()

    def files_in(
        self, folders: Sequence[str], extensions: Sequence[str]
    ) -> Manifest | Recorded:
        """List the files directly inside ``folders`` that match ``extensions``. Absolute paths bypass recorded input."""
        if self._is_recorded("landing_files") and not any(
            re.match(r"/|[\w+.-]+:/", folder) for folder in folders
        ):
            return self._recorded().where(
                F.col("folder").isin(*folders) & has_extension(extensions)
            )
        return Manifest.of(
            self.spark, self.root, {folder: folder for folder in folders}
        ).where(has_extension(extensions))

    def csv_files(self, folder: str) -> DataFrame:
        """Read the files accepted by a landing folder's feed, in the format that ``parse_csv_grid`` expects."""
        if self._is_recorded("landing_files", folder):
            return self.files_in([folder], self._endings(folder)).text_chunks()
        return self._real_files(folder).text_chunks()

    def bank1_rows(self) -> DecodeResult:
        """Read bank 1 statement rows from both workbook and CSV exports."""
        if self._is_recorded("sheet_rows", BANK1_FOLDER):
            workbooks = self._already_decoded("sheet_rows")
            csv_grids = []
        else:
            manifest = self._real_files(BANK1_FOLDER)
            workbooks = decode_workbooks(manifest.whole_files())
            chunks_df = manifest.where(
                ~has_extension(WORKBOOK_EXTENSIONS)
            ).text_chunks()
            csv_grids = [
                parse_export_grid(chunks_df, "file_name", endings=ANY_EXTENSION).drop(
                    "file_id"
                )
            ]
        return DecodeResult(
            union_by_name(
                [repartition_by_slice(workbooks.rows, "file_name"), *csv_grids]
            ),
            workbooks.problems,
        )

    def bill_lines(self) -> DecodeResult:
        """Read the text lines of the card bills."""
        if self._is_recorded("bill_lines", BILLS_FOLDER):
            return self._already_decoded("bill_lines")
        return decode_pdfs(
            self._real_files(BILLS_FOLDER).whole_files(), endings=ANY_EXTENSION
        )

    def recorded_pages(self) -> DataFrame:
        """Read the recorded point-of-sale API responses."""
        return read_for_parsing(self.spark, self.root, "api_pages")

    def _everywhere(self) -> Manifest | Recorded:
        if self._is_recorded("landing_files", *self.folders):
            return self._recorded()
        folder_names = list(FEED_FOLDERS)
        if (
            DOWNLOADS_FOLDER in self.folders
            or Folder(self.spark, self.root).resolve(DOWNLOADS_FOLDER).exists()
        ):
            folder_names.append(DOWNLOADS_FOLDER)
        labels_by_path = {
            path: name for name in folder_names for path in self._paths(name)
        }
        return Manifest.of(self.spark, self.root, labels_by_path, subfolders=True)

    def _real_files(self, folder: str) -> Manifest:
        paths = self._paths(folder)
        manifest = Manifest.of(
            self.spark, self.root, dict.fromkeys(paths, folder)
        ).where(has_extension(self._endings(folder)))
        return manifest.with_unique_names() if len(paths) > 1 else manifest

    def _paths(self, folder: str) -> Sequence[str]:
        paths = self.folders.get(folder, folder)
        return paths if isinstance(paths, list | tuple) else [paths]

    def _endings(self, folder: str) -> Sequence[str]:
        return self.endings.get(folder, FEED_EXTENSIONS[folder])

    def _recorded(self) -> Recorded:
        return Recorded(read_input(self.spark, self.root, "landing_files"))

    def _is_recorded(self, table_name: str, *folders: str) -> bool:
        return (
            self.folders.keys().isdisjoint(folders)
            and Folder(self.spark, f"{self.root}/{table_name}.parquet").exists()
        )

    def _already_decoded(self, table_name: str) -> DecodeResult:
        empty_problems_df = create_empty_df(
            self.spark, "file_name string, problem string"
        )
        return DecodeResult(
            read_input(self.spark, self.root, table_name), empty_problems_df
        )
