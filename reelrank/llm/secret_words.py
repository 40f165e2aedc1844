"""Word lists and credential formats used by the secret scanner."""

# Substrings of variable and key names that typically hold credentials.
CREDENTIAL_NAMES = ("auth", "credential", "key", "pass", "pwd", "secret", "token")

# Words indicating that a random-looking value is not a secret.
BENIGN_NAMES = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "example",
    "fingerprint",
    "hash",
    "id",
    "integrity",
    "md5",
    "public",
    "revision",
    "sha",
    "uuid",
    "version",
)

# Substrings of placeholder credentials in documentation and templates.
PLACEHOLDERS = (
    "1234",
    "abcd",
    "change",
    "dummy",
    "example",
    "fake",
    "here",
    "insert",
    "none",
    "null",
    "placeholder",
    "redacted",
    "replace",
    "sample",
    "test",
    "todo",
    "xxx",
    "your",
)

# Path patterns for files that are likely, and unlikely, to contain real credentials.
CONFIG_PATHS = ("conf", "credential", "deploy", r"\.env", r"\.pem", "settings")
BENIGN_PATHS = ("doc", "example", "fixture", "lock", "readme", "sample", "test")

# Prefix patterns of well-known credential formats.
FORMATS = {
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "github_token": "gh[opsur]_|github_pat_",
    "gitlab_token": "glpat-",
    "google_api_key": "AIza",
    "json_web_token": r"eyJ[\w-]+\.",
    "private_key": "-----BEGIN",
    "secret_key": "[rs]k_live_|sk-",
    "slack_token": "xox[abprs]-",
}

# Common words in English prose and code identifiers.
DICTIONARY = tuple("""
    able abstract access account action address admin all and api application array auth base body
    buffer build cache call change check class client code command common config connection
    content context control count create current data date default delete description document
    domain element end entry environment error event exception factory field file filter find
    first for form from function get group handler header home host http image index info ing
    input instance inter item key length level library line link list load local log main manager
    map max ment message method mode model module name nation ness network new node not number
    object open option order out over package page param parse pass path point port post pre
    private process product project property provider public query read record remote request
    resource response result return root run secret security server service session set size
    source start state status store stream string system table task template text the thread time
    tion token type update user util value version view with word work write
""".split())
