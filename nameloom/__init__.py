"""Spark jobs that turn raw blockchain logs into analytics tables for an on-chain name service."""

from nameloom.session import build_session
from nameloom.sources.chain import ChainSource
from nameloom.sources.dataset import Dataset

__all__ = ["ChainSource", "Dataset", "build_session"]
