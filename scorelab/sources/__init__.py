"""Readers for the scored tables: declared schemas, Parquet and CSV scans."""

from scorelab.sources.tables import SCHEMAS, read_table
from scorelab.sources.csv import csv_scan
