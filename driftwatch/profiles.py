"""Run profiles and fixed parameters of the snow-depth job.

Two profiles share one operator set.  ``BASIC`` keeps clock time as written,
drops unparsable lines and text-filled probe columns, and uses mean, minimum
and maximum per probe plus the numeric site id as features.  ``EXTENDED``
reads timestamps as instants, takes the America/Anchorage local day, rejects
whole files on any unparsable value, adds variance and gradient features and
trains on the auxiliary reference logger as well.
"""

from __future__ import annotations

from dataclasses import dataclass

# Local time zone of the survey area.
LOCAL_ZONE = "America/Anchorage"
# Zero-based positions of the seven depth columns in a survey sheet line.
SURVEY_DEPTH_POSITIONS = (4, 6, 8, 10, 12, 14, 16)
# Zero-based position of the site key in a survey sheet line.
SURVEY_KEY_POSITION = 2
# Site id and source name given to rows of the auxiliary reference logger.
AUX_SITE_ID = 9999
AUX_SOURCE = "2024_reference"
# Base name of a campaign's auxiliary reference logger file.
AUX_FILE_NAME = "2024.csv"
# Temperatures below this can't be real.
ABSOLUTE_ZERO_C = -273.15
# Centimetres per inch, for hand-entered reference depths.
CM_PER_INCH = 2.54
# Leave-one-out validation needs at least this many training rows.
MIN_VALIDATION_ROWS = 5


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings: bootstrap samples, every feature tried per split."""

    n_trees: int = 300
    max_depth: int = 8
    seed: int = 42


@dataclass(frozen=True)
class Profile:
    name: str
    local_days: bool  # True: UTC instants shifted to LOCAL_ZONE; False: clock date as written
    reject_bad_files: bool  # True: a bad timestamp or cell rejects the file; False: drop line / column
    numeric_heights_required: bool
    variance_and_gradients: bool
    site_id_feature: bool
    auxiliary_rows: bool

    @property
    def day_column(self) -> str:
        return "local_date" if self.local_days else "clock_date"


BASIC = Profile(
    name="basic",
    local_days=False,
    reject_bad_files=False,
    numeric_heights_required=False,
    variance_and_gradients=False,
    site_id_feature=True,
    auxiliary_rows=False,
)

EXTENDED = Profile(
    name="extended",
    local_days=True,
    reject_bad_files=True,
    numeric_heights_required=True,
    variance_and_gradients=True,
    site_id_feature=False,
    auxiliary_rows=True,
)

PROFILES = {p.name: p for p in (BASIC, EXTENDED)}
