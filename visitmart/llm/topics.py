"""Coarse keyword-based topic classification for unlabelled documents."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    concat,
    element_at,
    lit,
    size,
    transform,
)

GENERAL = "general"
# Space-separated lowercase keywords for each topic.
KEYWORDS = {
    "commerce": "price discount shipping checkout invoice customer refund preis prix precio",
    "health": "patient treatment symptoms disease clinical therapy vaccine krankheit maladie enfermedad",
    "legal": "license licensed copyright rights liability warranty court gericht tribunal derechos",
    "science": "theorem experiment hypothesis equation molecule research forschung recherche investigación",
    "software": "function import return server database compiler token password api software",
    "sport": "match league goal coach tournament championship mannschaft équipe equipo",
}


def keyword_topic(words: Column, keywords: Mapping[str, str] = KEYWORDS) -> Column:
    """Return the topic with the most distinct keyword matches in the lowercase ``words``.

    Ties go to the first topic listed. Falls back to ``GENERAL`` if no keyword matches.
    """
    keyword_arrays = {topic: lit(terms.split()) for topic, terms in keywords.items()}

    def select_topic(matches: Column) -> Column:
        counts = array(
            lit(0),
            *(
                size(array_intersect(matches, terms))
                for terms in keyword_arrays.values()
            )
        )
        return element_at(
            lit([GENERAL, *keyword_arrays]),
            array_position(counts, array_max(counts)).cast("int"),
        )

    # Wrap the matches in a single-element array so the words are scanned once, not once per topic.
    matches = array(array_intersect(words, concat(*keyword_arrays.values())))
    return transform(matches, select_topic)[0]
