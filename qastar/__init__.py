"""qastar: analytics for question-and-answer community data on Apache Spark.

Raw questions, answers, users and tags are cleaned (silver), modelled as a
star schema (gold: calendar, dimensions, bridge, facts), reported in one wide
table (semantic), checked by distributed data-quality rules, and analysed for
questions such as which topics are trending but still unanswered.
"""

__version__ = "0.1.0"
