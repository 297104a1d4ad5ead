"""Main-text extraction from web pages with a recurrent block labeller."""

from hopgraph.llm.extraction.labeller import BlockLabeller, fit_block_labeller

__all__ = ["BlockLabeller", "fit_block_labeller"]
