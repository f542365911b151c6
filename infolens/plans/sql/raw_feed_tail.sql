-- Every message as received.
SELECT "partition", "offset", value FROM feed_messages
