"""File access from Python tasks using the cluster's Hadoop file system configuration."""

import json
import re

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(r"(?s)(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(.*)")
_HADOOP_CONF_PREFIXES = ("fs.", "dfs.")
# Maps Arrow S3 options to the corresponding Hadoop config keys under fs.s3a.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def split_uri(uri: str) -> tuple[str, str, str]:
    """Split a URI into scheme, authority and path. The first two are empty for a plain path."""
    return _URI_PATTERN.fullmatch(uri).groups("")


class FileSystems:
    """Creates and caches Arrow file systems using the session's Hadoop configuration."""

    def __init__(self, settings: dict[str, str]):
        self._settings, self._opened = settings, {}

    @classmethod
    def of(cls, spark: SparkSession) -> "FileSystems":
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        mapper = spark._jvm.com.fasterxml.jackson.databind.ObjectMapper()
        settings = {}
        for prefix in _HADOOP_CONF_PREFIXES:
            props = json.loads(
                mapper.writeValueAsString(hadoop_conf.getPropsWithPrefix(prefix))
            )
            settings |= {
                prefix + key: value.strip() for key, value in props.items() if value
            }
        return cls(settings)

    def open(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and the path within that file system."""
        scheme, authority, path = split_uri(uri)
        if not scheme:
            scheme, authority, _ = split_uri(self._settings["fs.defaultFS"])
        if (scheme, authority) not in self._opened:
            self._opened[scheme, authority] = self._connect(scheme, authority)
        filesystem, base_path = self._opened[scheme, authority]
        return filesystem, base_path + path

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        if scheme == "file":
            return fs.LocalFileSystem(), ""
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self.s3_options(authority)), authority
        # Fall back to the Hadoop client, which handles any scheme the cluster has a connector for.
        return (
            fs.HadoopFileSystem(
                f"{scheme}://{authority}", 0, extra_conf=self._settings
            ),
            "",
        )

    def s3_options(self, bucket: str) -> dict[str, str | bool]:
        """Return a bucket's endpoint and credentials. Per-bucket settings override global ones."""

        def get_setting(key: str) -> str:
            global_value = self._settings.get(f"fs.s3a.{key}", "")
            return self._settings.get(f"fs.s3a.bucket.{bucket}.{key}", global_value)

        return {
            option: get_setting(key)
            for option, key in _S3_OPTIONS.items()
            if get_setting(key)
        } | {
            "scheme": (
                "http" if get_setting("connection.ssl.enabled") == "false" else "https"
            ),
            "anonymous": get_setting("aws.credentials.provider")
            .split(",")[0]
            .endswith("AnonymousAWSCredentialsProvider"),
        }
