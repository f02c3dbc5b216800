"""Retry rules that resolve a request's logged attempts to a single outcome."""

MAX_ATTEMPTS = 3

IS_SUCCESS = "http_status BETWEEN 200 AND 299"
IS_SERVER_ERROR = "http_status BETWEEN 500 AND 599"
IS_THROTTLED = "http_status IN (403, 429)"


def _is_terminal_attempt(is_retryable: str) -> str:
    """Build a predicate for non-retryable attempts within `MAX_ATTEMPTS`.

    Transport failures (null status) are always retried.
    """
    return f"attempt BETWEEN 1 AND {MAX_ATTEMPTS} AND NOT ({IS_SERVER_ERROR} OR {is_retryable})"


# A request's earliest terminal attempt determines its outcome. The site throttles page requests with
# both 403 and 429, but a 403 for a single offer is a final response.
IS_TERMINAL_PAGE_ATTEMPT = _is_terminal_attempt(IS_THROTTLED)
IS_TERMINAL_PROBE_ATTEMPT = _is_terminal_attempt("http_status = 429")
