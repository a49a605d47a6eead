"""Spark pipelines that turn pages captured from a property site into listing tables, exports and market reports."""

import sys

from pyspark import cloudpickle

from listingloom.site_profile import PROPERTY_SITE, Selector, SiteProfile

__all__ = ["PROPERTY_SITE", "Selector", "SiteProfile"]

# Serialize the small amount of Python task code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
