"""Settings that point ``s3a://`` paths at an S3-compatible object store."""

_ENVIRONMENT_CREDENTIALS = (
    "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider"
)


def object_store_settings(
    endpoint: str, path_style: bool = True, ssl: bool = True
) -> dict[str, str]:
    """Return session settings for the object store at ``endpoint``. Requires ``hadoop-aws`` on the cluster.

    The connector reads ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY`` from the environment of each
    Spark process, so credentials are never hardcoded or passed as arguments.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.aws.credentials.provider": _ENVIRONMENT_CREDENTIALS,
    }
