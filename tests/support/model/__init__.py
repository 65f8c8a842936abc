"""A brute-force, pure-Python reference model that computes the expected output of every job.

``ReferenceModel(input_dir).<job>()`` returns the job's rows as tuples in the job's column order. The model shares
no code with the library: it slices bytes, sorts entire lists and traverses the tree one parent at a time.
"""

from tests.support.model.money import RevenueModel
from tests.support.model.upkeep import MaintenanceModel


class ReferenceModel(MaintenanceModel, RevenueModel):
    """The combined reference model for all jobs."""
