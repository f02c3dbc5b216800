"""Settings shared across jobs: the crawled site and the run time."""

from dataclasses import dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Site:
    """The classifieds site that is crawled, probed and geocoded."""

    source: str = "board"
    scheme: str = "https"
    host: str = "www.board.example"
    offers_path: str = "/api/v1/offers/"
    page_size: int = 40

    @classmethod
    def of(cls, spark: SparkSession) -> "Site":
        """Build a site from the session's `spark.doorstep.site.<field>` settings."""
        field_conf_keys = (
            (field, f"spark.doorstep.site.{field.name}") for field in fields(cls)
        )
        return cls(
            *(
                field.type(spark.conf.get(conf_key, str(field.default)))
                for field, conf_key in field_conf_keys
            )
        )

    @property
    def root(self) -> str:
        return f"{self.scheme}://{self.host}"


BOARD = Site()

# Jobs take the run time as an argument instead of reading the system clock, so task retries and reruns
# write the same rows. This default applies when none is given; the CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)
