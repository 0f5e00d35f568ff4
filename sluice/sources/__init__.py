"""Readers and writers: text files and the rolling file sink (:mod:`.files`),
generated data (:mod:`.generators`), Kafka (:mod:`.kafka`) and JDBC (:mod:`.jdbc`)."""
