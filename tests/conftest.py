import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from folders import data_root
from panelwright.plans import panel
from panelwright.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelwright-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    # Use the shared folder the session names; only a session without one
    # gets a scratch folder of its own.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


_PANEL_INPUTS = {}


@pytest.fixture(scope="module")
def panel_inputs_once():
    """Jobs on the same folder share the panel's inputs, which take most of their time.

    The first job on a folder builds them; each job still assembles its own panel.
    """
    build = panel.build_inputs

    def shared(sources, parallel=4, tidy=None, definitions=panel.STUDY):
        key = sources.root, tidy is None, repr(definitions)
        if key not in _PANEL_INPUTS:
            _PANEL_INPUTS[key] = build(sources, parallel, tidy, definitions)
        return _PANEL_INPUTS[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(panel, "build_inputs", shared)
        yield
