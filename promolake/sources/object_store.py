"""Access to an S3-compatible bucket through Hadoop's S3A connector, which requires the `hadoop-aws` package."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from promolake.session import ConfigurationError

BUCKET_SETTING = "spark.promolake.store.bucket"
PREFIX_SETTING = "spark.promolake.store.prefix"
ENDPOINT_SETTING = "spark.promolake.store.endpoint"
PROVIDER_SETTING = "spark.promolake.store.credentialsProvider"

_CREDENTIAL_ENV_VARS = {
    "access.key": "AWS_ACCESS_KEY_ID",
    "secret.key": "AWS_SECRET_ACCESS_KEY",
    "session.token": "AWS_SESSION_TOKEN",
}


class MissingCredentialsError(ConfigurationError):
    """Raised when a bucket is configured without credentials."""


def connect_bucket(
    spark: SparkSession, env: Mapping[str, str] = os.environ
) -> str | None:
    """Set up S3A access to the configured bucket and return its base path, or None if no bucket is set.

    The options apply only to this bucket. Missing credentials raise here, before any job starts.
    """
    bucket = spark.conf.get(BUCKET_SETTING, None)
    if not bucket:
        return None
    options = _resolve_credentials(spark, env)
    if endpoint := spark.conf.get(ENDPOINT_SETTING, None):
        options |= {"endpoint": endpoint, "path.style.access": "true"}
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for option, value in options.items():
        hadoop_conf.set(f"fs.s3a.bucket.{bucket}.{option}", value)
    return f"s3a://{bucket}/{spark.conf.get(PREFIX_SETTING, 'promolake')}"


def _resolve_credentials(spark: SparkSession, env: Mapping[str, str]) -> dict[str, str]:
    """Resolve credentials in order: a configured provider (e.g. an instance role), Spark config, the environment."""
    if provider := spark.conf.get(PROVIDER_SETTING, None):
        return {"aws.credentials.provider": provider}
    conf_credentials = {
        option: spark.conf.get(f"spark.hadoop.fs.s3a.{option}", None)
        for option in _CREDENTIAL_ENV_VARS
    }
    env_credentials = {
        option: env.get(env_var) for option, env_var in _CREDENTIAL_ENV_VARS.items()
    }
    for credentials in (conf_credentials, env_credentials):
        if credentials["access.key"] and credentials["secret.key"]:
            return {option: value for option, value in credentials.items() if value}
    raise MissingCredentialsError(
        "Set AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY, or spark.hadoop.fs.s3a.access.key and"
        f" spark.hadoop.fs.s3a.secret.key, or {PROVIDER_SETTING}"
    )
