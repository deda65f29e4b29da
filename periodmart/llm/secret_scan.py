"""Secret scans: candidates found by pattern, false positives removed by a random forest.

Candidates are unbroken runs of key-like characters with a digit, and, whatever their length
and characters, values assigned to a credential's name, strings with an issuer's prefix and
passwords in connection strings. The forest looks at a
candidate's length and character transitions, at how much of it dictionary words cover, at
the path of its document and at the words beside it. It learns from labelled findings:
given ones, or those that plain rules are sure about (``rule_labels``).

Everything is DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.llm.common import free_name, keyed_rows, row_marks, with_marks, written

_KEY_CHARS = r"A-Za-z0-9+/_.@\-"
# A name's ending begins like a new word: authToken and auth_key are credentials, author is not.
_CREDENTIAL = r"(?i:passw(?:or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|auth)"
_ASSIGNED = _CREDENTIAL + r"(?:[_\-A-Z0-9][\w\-]{0,30})?[\"']?\s{0,3}(?:=>|:=|=|:)\s{0,3}"
_IN_URL = r"://[^\s:/@]{0,64}:"
#: The first look back at one or two characters spares most places the long ones.
CANDIDATE = "|".join([
    rf"(?<=:)(?<={_IN_URL})[^\s/]+(?=@)",
    r"(?<=\w:)(?<!(?i:mailto):)(?=[^\s/:@]*[0-9!#$%&*])[^\s/:@]+(?=@\w)",
    rf"(?<=[\"'])(?<={_ASSIGNED}[\"'])[^\"'\r\n]+(?=[\"'])",
    rf"(?<=[=:>]\s{{0,3}})(?<={_ASSIGNED})[^\s\"'=:>][^\s\"']*(?<![.,;)])",
    rf"(?<![{_KEY_CHARS}])(?:AKIA|ASIA|gh[pousr]_|xox[abprs]-|AIza)[A-Za-z0-9_\-]+",
    # At least 12 characters with a digit among them, and base64 padding.
    rf"(?<![{_KEY_CHARS}])(?=[A-Za-z+/_.@\-]*[0-9])[{_KEY_CHARS}]{{12,}}={{0,2}}",
])
#: Characters kept on either side of a candidate.
BESIDE = 60
#: Findings beside which a word must stand to count as a dictionary word.
DICTIONARY_SIGHTINGS = 3
REPLACEMENT = "[secret removed]"

_ISSUED = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_\-]{35})$"
_PLAIN = r"@|^[0-9.+/_\-]+$|^v?[0-9]+(\.[0-9]+)+|^(www\.|[a-z0-9\-]+\.(com|org|net|example)\b)"
_MAIL = r"^[\w.+\-]+@[\w\-]+(\.[\w\-]+)+$"
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|xxxx|test"

FEATURES = (
    "length", "digit_share", "capital_share", "distinct_share", "transitions", "word_cover",
    "mail_or_host", "path_depth", "sample_path", "credential_before", "assigned", "in_prose", "quoted", "placeholder_beside",
)


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def find_candidates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """One row per candidate: ``finding, doc_id, path, position, value, before, after``.

    ``position`` counts characters from 0. Null texts have no candidates.
    """
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")).alias("path"),
        F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.col(text).alias("text"),
    ).where(F.size("values") > 0)
    # What lies between the candidates gives their context, and its lengths their positions.
    texts = texts.select("row", "doc_id", "path", "values", F.split("text", CANDIDATE, -1).alias("gaps"))
    lengths = F.zip_with("gaps", "values", lambda g, v: F.char_length(g) + F.coalesce(F.char_length(v), F.lit(0)))
    texts = texts.withColumn("lengths", lengths)
    begins = F.aggregate(
        "lengths", F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n))
    )
    texts = texts.withColumn("begins", begins)
    found = F.transform("values", lambda v, i: F.struct(
        i.alias("nth"),
        (F.get("begins", i) + F.char_length(F.get("gaps", i))).alias("position"),
        v.alias("value"),
        F.right(F.get("gaps", i), F.lit(BESIDE)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(BESIDE)).alias("after"),
    ))
    # explode_outer, because Spark guards a plain explode with a filter that computes the array again.
    return texts.select("row", "doc_id", "path", F.explode_outer(found).alias("f")).select(
        F.concat_ws("-", "row", "f.nth").alias("finding"), "doc_id", "path", "f.position", "f.value", "f.before", "f.after"
    )


def finding_features(findings: DataFrame) -> DataFrame:
    """``findings`` with the columns ``FEATURES``. Pass a written table: it is read thrice.

    The dictionary is made of the words that stand beside findings, over all documents.
    """
    beside = F.lower(F.concat_ws(" ", "before", "after"))
    dictionary = (
        findings.select(F.explode(F.regexp_extract_all(beside, F.lit(r"(?<=\s)\p{L}{3,}(?=[\s.,])"), F.lit(0))).alias("word"))
        .groupBy("word").count().where(F.col("count") >= DICTIONARY_SIGHTINGS).select("word")
    )
    parts = findings.select("finding", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    covered = parts.join(dictionary, "word").groupBy("finding").agg(F.sum(F.char_length("word")).alias("covered"))

    value, length = F.col("value"), F.char_length("value").cast("double")
    before, after = F.col("before"), F.col("after")
    # A user's name before the password may be a candidate itself, so that only the colon is left.
    in_url = before.rlike(r"(://[^\s/@]*|\w|^):$") & after.startswith("@")
    given = before.rlike(_ASSIGNED + "[\"']?$") | in_url
    near = F.concat(F.right("before", F.lit(30)), F.lit(" "), F.left("after", F.lit(30)))
    return findings.join(covered, "finding", "left").withColumns({
        "length": length,
        "digit_share": _count(value, "[0-9]") / length,
        "capital_share": _count(value, "[A-Z]") / length,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / length,
        "transitions": (_count(value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1) / length,
        "word_cover": F.coalesce("covered", F.lit(0)) / length,
        "mail_or_host": _flag(value.rlike(_PLAIN) & (~given | value.rlike(_MAIL) | ~value.contains("@"))),
        "path_depth": _count(F.col("path"), "/").cast("double"),
        "sample_path": _flag(F.col("path").rlike(r"(?i)(^|[/_.\-])(tests?|examples?|fixtures?|samples?|docs?)([/_.\-]|$)")),
        "credential_before": _flag(F.right("before", F.lit(30)).rlike(_CREDENTIAL)),
        "assigned": _flag(given),
        # A colon in a sentence: "the token: a word that stands for another".
        "in_prose": _flag(before.rlike(r":\s+$") & value.rlike(r"^\p{Ll}+$") & after.rlike(r"^,? \p{Ll}+\b")),
        "quoted": _flag(F.col("before").rlike("[\"'`]$")),
        "placeholder_beside": _flag(near.rlike(_PLACEHOLDER)),
    }).drop("covered")


def rule_labels(features: DataFrame) -> DataFrame:
    """Add ``label``: 1 or 0 where plain rules are sure, else null.

    Sure secrets have an issuer's format, or are assigned to a credential's name. Sure
    false positives are addresses, hosts, plain numbers, placeholders, and values made
    mostly of dictionary words, and the first word of a sentence's part after a colon. Other
    assigned numbers and plain words can be either.
    """
    assigned = F.col("assigned") > 0
    harmless = (F.col("mail_or_host") > 0) | F.col("value").rlike(_PLACEHOLDER) | (F.col("word_cover") > 0.6)
    either = assigned & F.col("value").rlike(r"^([0-9]+|\p{L}\p{Ll}*)$")
    issued = F.col("value").rlike(_ISSUED)
    return features.withColumn("label", F.when(issued, 1.0).when(F.col("in_prose") > 0, 0.0).when(either, None).when(harmless, 0.0).when(assigned, 1.0))


def scan(documents: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
         path: str | None = "source") -> DataFrame:
    """Every candidate with its ``score`` (share of the forest's votes) and ``is_secret``.

    ``labelled`` holds findings with ``FEATURES`` and ``label`` 0 or 1; without it, those
    that ``rule_labels`` is sure about are learned from. If the labelled findings are all
    of one class there is nothing to tell apart: every candidate scores as that class, or
    0 if there are none. All labelled findings are learned from. Equal ones weigh the
    logarithm of their number, so that copies don't outweigh other shapes, and both
    classes weigh the same.
    """
    findings = written(find_candidates(documents, doc_id, text, path), "secret-candidates")
    features = written(rule_labels(finding_features(findings)), "secret-features")
    known = (labelled if labelled is not None else features).where("label in (0, 1)")
    shapes = known.groupBy(*FEATURES, F.col("label").cast("double").alias("label")).agg(F.log2(F.count("*") + 1).alias("_weight"))
    shapes = written(shapes.sortWithinPartitions(*FEATURES, "label"), "labelled-findings")
    classes = {r["label"]: r["total"] for r in shapes.groupBy("label").agg(F.sum("_weight").alias("total")).collect()}
    if len(classes) < 2:
        scored = features.withColumn("score", F.lit(next(iter(classes), 0.0)))
    else:
        share = sum(classes.values()) / 2 / F.when(F.col("label") > 0, classes[1.0]).otherwise(classes[0.0])
        forest = RandomForestClassifier(
            numTrees=20, maxDepth=6, seed=17, labelCol="label", featuresCol="_x", probabilityCol="_p", weightCol="_weight"
        )
        model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="_x"), forest]).fit(
            shapes.withColumn("_weight", F.col("_weight") * share)
        )
        scored = model.transform(features).withColumn("score", F.get(vector_to_array("_p"), 1))
    return scored.select(*findings.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def remove_secrets(documents: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
                   path: str | None = "source", n_chars: str | None = "n_chars") -> DataFrame:
    """The documents, all kept, with ``REPLACEMENT`` in place of every secret.

    A secret is replaced where it was found, and wherever the same value is a candidate in
    the same text; other words stay as they are. ``n_chars``, if the documents have it, is
    counted anew where a text changed. Rows are cleaned by their own text, whatever their id.
    """
    rows, key = keyed_rows(documents, "keyed-documents")
    found = scan(rows, labelled, key, text, path)
    places = F.struct("position", F.char_length("value").alias("length"))
    secrets = found.groupBy("doc_id", "value").agg(F.max("is_secret").alias("secret"), F.collect_list(places).alias("places")).where("secret")
    # From the last to the first, so that the places before stay where they are.
    secrets = secrets.groupBy("doc_id").agg(F.sort_array(F.flatten(F.collect_list("places")), asc=False).alias("places"))
    secrets = written(secrets, "secrets")
    hit, row, spots = (free_name(rows, name) for name in ("_hit", "_secret_row", "_places"))
    marked = with_marks(rows, key, row_marks(secrets, "doc_id"), hit)
    changed = marked.where(F.col(hit)).join(secrets.toDF(row, spots), F.col(key) == F.col(row))
    cleaned = F.aggregate(spots, F.col(text), lambda kept, at: F.overlay(kept, F.lit(REPLACEMENT), at["position"] + 1, at["length"]))
    changed = changed.withColumn(text, cleaned)
    if n_chars in documents.columns:
        changed = changed.withColumn(n_chars, F.char_length(text).cast(documents.schema[n_chars].dataType))
    return marked.where(~F.col(hit)).select(*documents.columns).unionByName(changed.select(*documents.columns))
