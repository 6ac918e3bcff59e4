import os
import shutil
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from claimscope.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimscope-tests-")
    os.environ.setdefault("SPARK_LOCAL_DIRS", scratch)
    session = local_session(cores=4, shuffle_partitions=4, app="claimscope-tests")
    session.conf.set("claimscope.warehouse", os.path.join(scratch, "warehouse"))
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    path = tempfile.mkdtemp(prefix="claimscope-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
