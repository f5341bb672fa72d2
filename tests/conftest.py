def pytest_configure(config):
    """Register the fixtures as a plugin so all test directories share them, and one Spark session, per run."""
    config.pluginmanager.import_plugin("tests.fixtures")
