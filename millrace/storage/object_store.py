"""Access to a bucket in an S3-compatible object store.

The cluster must provide a ``hadoop-aws`` connector that matches its Hadoop client version.
"""

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

_BUCKET_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]")
_KEY_PAIR_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"


@dataclass(frozen=True)
class Bucket:
    """Connection settings for a bucket.

    An ``http://`` endpoint disables TLS. Without keys, the connector uses its default credential providers, such as an
    instance role. The keys are excluded from ``repr``, and Spark redacts their settings in its logs.
    """

    name: str
    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def __post_init__(self) -> None:
        if not _BUCKET_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                "a bucket name has 3 to 63 lower-case letters, digits, dots and hyphens"
            )
        if bool(self.access_key) != bool(self.secret_key):
            raise ValueError("give both the access key and the secret key, or neither")

    @classmethod
    def from_environment(
        cls, name: str, endpoint: str, path_style: bool = True
    ) -> "Bucket":
        """Read credentials from the standard AWS environment variables, which keeps them off the command line."""
        credentials = os.environ.get("AWS_ACCESS_KEY_ID"), os.environ.get(
            "AWS_SECRET_ACCESS_KEY"
        )
        return cls(name, endpoint, *credentials, path_style)

    def uri(self, path: str) -> str:
        return f"s3a://{self.name}/{path.lstrip('/')}"

    def options(self) -> dict[str, str]:
        """Return the per-bucket S3A options. They can also be passed to DataFrame readers and writers."""
        options = {
            "endpoint": self.endpoint,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        if self.access_key:
            options["access.key"] = self.access_key
            options["secret.key"] = self.secret_key
            options["aws.credentials.provider"] = _KEY_PAIR_PROVIDER
        return {
            f"fs.s3a.bucket.{self.name}.{option}": value
            for option, value in options.items()
        }

    def attach(self, spark: SparkSession) -> None:
        """Configure the session for this bucket. Call before the first access, because Hadoop caches the connection."""
        for option, value in self.options().items():
            spark.conf.set(option, value)
