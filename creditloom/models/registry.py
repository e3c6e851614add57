"""Model registry that stores the active model and JSON metadata describing it and its location."""

import json
import logging
import re
import uuid
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from creditloom.errors import MissingTableError
from creditloom.models.logistic import LogisticModel
from creditloom.sources.files import Location

log = logging.getLogger(__name__)

_METADATA_NAME = re.compile(r"model-(\d{6,})\.json")
